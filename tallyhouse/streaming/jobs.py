"""Streaming jobs.

Each job streams its input tables from ``data_dir``, writes to ``output_dir`` and checkpoints to ``checkpoint_dir``,
which defaults to a subdirectory of the output. Rerunning with the same directories resumes from the checkpoint.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import SNAPSHOT
from tallyhouse.sources.changes import image_field
from tallyhouse.sources.feeds import get_feed_records
from tallyhouse.streaming import (
    alerts,
    ingestion,
    live,
    payments,
    sequencing,
    views,
    visits,
)
from tallyhouse.streaming.runner import SINGLE_BATCH_TRIGGER, Pace, StreamRun

FACT_COLUMNS = (
    "event_key",
    "item_number",
    "event_type",
    "event_time",
    "schema_version",
    "trace_id",
    "order_number",
    "cart_id",
    "sku",
    "quantity",
    "amount",
    "ip_address",
    "user_agent",
)
MIRRORED_FIELDS = ("email", "is_active", "sku", "qty")


def event_ingestion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: Pace = SINGLE_BATCH_TRIGGER,
) -> DataFrame:
    """Ingest raw events exactly once into masked ``event_facts``, routing invalid records to ``dead_letters``."""
    run = StreamRun(
        spark, "event_ingestion", data_dir, output_dir, checkpoint_dir, pace
    )
    run.consume(
        get_feed_records(run.stream("landing_records"), "events"), ingestion.ingest
    )
    return ingestion.read_facts(run.store).select(*FACT_COLUMNS)


def dead_letter_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: Pace = SINGLE_BATCH_TRIGGER,
    renamed_types: Mapping[str, str] | None = None,
    dismiss: Sequence[int] = (),
) -> DataFrame:
    """Catch up on ingestion, then replay dead letters with deprecated event types mapped to their current names.

    Dead letters whose record IDs are in ``dismiss`` are marked as resolved instead of being replayed.
    """
    run = StreamRun(
        spark, "event_ingestion", data_dir, output_dir, checkpoint_dir, pace
    )
    run.consume(
        get_feed_records(run.stream("landing_records"), "events"), ingestion.ingest
    )
    if dismiss:
        ingestion.dismiss_dead_letters(run.store, dismiss)
    replay_log_df = ingestion.replay_dead_letters(
        run.store, ingestion.RENAMED_TYPES if renamed_types is None else renamed_types
    )
    return replay_log_df.select("record_id", "reason", "outcome", "event_key")


def event_dedupe_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: Pace = SINGLE_BATCH_TRIGGER,
) -> DataFrame:
    """Deduplicate service events into ``distinct_service_events``, regardless of how late redeliveries arrive."""
    run = StreamRun(spark, "event_dedupe", data_dir, output_dir, checkpoint_dir, pace)
    run.consume(run.stream("service_events"), ingestion.relay_once)
    return ingestion.read_relayed_events(run.store)


def live_sales_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: Pace = SINGLE_BATCH_TRIGGER,
) -> DataFrame:
    """Maintain the dashboard's daily totals in ``live_sales``."""
    run = StreamRun(spark, "live_sales", data_dir, output_dir, checkpoint_dir, pace)
    run.consume(
        run.stream("storefront_events").select(*live.SALES_COLUMNS), live.update_sales
    )
    return run.store.table("live_sales").read()


def online_users_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: Pace = SINGLE_BATCH_TRIGGER,
) -> DataFrame:
    """Maintain approximate visitor counts in ``online_users``, over five-minute windows that slide every minute."""
    run = StreamRun(spark, "online_users", data_dir, output_dir, checkpoint_dir, pace)
    run.consume(
        run.stream("storefront_events").select(*live.ONLINE_COLUMNS), live.update_online
    )
    return live.online_table(run.store).read()


def metric_alert_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: Pace = SINGLE_BATCH_TRIGGER,
) -> DataFrame:
    """Maintain ``metric_alerts`` for GMV drops, payment and order failures, zero-result searches and abandonment."""
    run = StreamRun(spark, "metric_alerts", data_dir, output_dir, checkpoint_dir, pace)
    run.consume(
        alerts.build_alert_signals(
            run.stream("storefront_events"), run.stream("service_events")
        ),
        alerts.update,
    )
    return run.store.table("metric_alerts").read()


def stock_price_view_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: Pace = SINGLE_BATCH_TRIGGER,
) -> DataFrame:
    """Maintain ``stock_price_view``, a materialized view of the latest reported stock levels and prices."""
    run = StreamRun(
        spark, "stock_price_view", data_dir, output_dir, checkpoint_dir, pace
    )
    run.consume(
        views.select_stock_and_price_changes(run.stream("service_events")),
        views.update_stock_and_prices,
    )
    return views.stock_price_table(run.store).read().drop("event_id")


def legacy_change_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: Pace = SINGLE_BATCH_TRIGGER,
) -> DataFrame:
    """Apply the legacy CDC feed to ``legacy_mirrors`` and ``legacy_id_map``. Rejects go to ``legacy_dead_letters``."""
    run = StreamRun(spark, "legacy_changes", data_dir, output_dir, checkpoint_dir, pace)
    run.consume(
        get_feed_records(run.stream("landing_records"), "legacy"), views.update_mirrors
    )
    mirrored_df = views.read_mirrored_rows(run.store)
    return mirrored_df.withColumns(
        {name: image_field(name) for name in MIRRORED_FIELDS}
    ).drop("image")


def session_outcome_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: Pace = SINGLE_BATCH_TRIGGER,
) -> DataFrame:
    """Sessionize customer events into ``visits``, classifying each session as converted, abandoned or browse-only."""
    run = StreamRun(spark, "visits", data_dir, output_dir, checkpoint_dir, pace)
    run.consume(
        visits.select_customer_events(run.stream("storefront_events")), visits.update
    )
    return visits.read_visits(run.store)


def event_reorder_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: Pace = SINGLE_BATCH_TRIGGER,
    stream_ends: bool = True,
) -> DataFrame:
    """Emit events in sequence to ``sequenced_events``. Out-of-order events stay buffered unless ``stream_ends``."""
    run = StreamRun(spark, "event_reorder", data_dir, output_dir, checkpoint_dir, pace)
    run.consume(
        sequencing.select_sequenced_events(run.stream("service_events")),
        sequencing.update,
    )
    if stream_ends:
        sequencing.dead_letter_held_events(run.store)
    return sequencing.outcome_table(run.store).read().drop("received_at")


def payment_timeout_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: Pace = SINGLE_BATCH_TRIGGER,
    as_of: datetime = SNAPSHOT,
) -> DataFrame:
    """Track in ``payment_outcomes`` whether each order was paid within a day, timed out or is still pending.

    In a long-running stream the clock advances from ``as_of``, so orders expire even when no events arrive.
    """
    run = StreamRun(
        spark, "payment_timeouts", data_dir, output_dir, checkpoint_dir, pace
    )
    run.consume(
        payments.select_placements_and_captures(run.stream("service_events")),
        lambda batch, store, token: payments.update(
            batch, store, token, as_of + run.running_for()
        ),
        timer=lambda: payments.expire_overdue(run.store, as_of + run.running_for()),
    )
    return payments.read_outcomes(run.store)
