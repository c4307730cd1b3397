"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from tallyhouse.cli import build_parser, main
from tallyhouse.functions.times import utc
from tallyhouse.registry import discover_jobs


def test_help_and_docs_list_every_job():
    documentation = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    for text in (build_parser().format_help(), documentation):
        assert [name for name in discover_jobs() if name not in text] == []


@pytest.mark.parametrize(
    ("arguments", "option", "value"),
    [
        (
            "stock_alerts tables --as-of 2025-01-02T07:00+07:00",
            "as_of",
            utc(2025, 1, 2),
        ),
        ("daily_aggregation tables --start 2025-01-02", "start", date(2025, 1, 2)),
        ("sales_cube tables --categories 1 2", "categories", [1, 2]),
        ("event_reorder_stream tables --no-stream-ends", "stream_ends", False),
    ],
)
def test_job_parameters_map_to_cli_options(arguments, option, value):
    assert getattr(build_parser().parse_args(arguments.split()), option) == value


@pytest.mark.parametrize("job", ["order_status_summary", "live_sales_stream"])
def test_writes_result_to_output_dir(store, tiny, job):
    main([job, tiny, "--output-dir", store.path])
    assert not store.table(f"results/{job}").read().isEmpty()
