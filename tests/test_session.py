"""Tests for session configuration and shared directory resolution."""

from unittest.mock import Mock

import pytest

from tallyhouse.session import TUNING_SETTINGS, configure_session, get_shared_dir


def session_without_checkpoints(master: str, settings: dict[str, str]) -> Mock:
    session = Mock(conf=settings)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_checkpoint_dir():
    session = session_without_checkpoints(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_only_local_session_falls_back_to_temp_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session_without_checkpoints("yarn", {}))
    local_session = session_without_checkpoints("local[2]", {})
    get_shared_dir(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()


def test_configure_session_preserves_existing_tuning_but_forces_utc(spark):
    session = spark.newSession()
    tuning_key = next(iter(TUNING_SETTINGS))
    session.conf.set(tuning_key, "7")
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    configure_session(session)
    assert (
        session.conf.get(tuning_key),
        session.conf.get("spark.sql.session.timeZone"),
    ) == ("7", "UTC")
