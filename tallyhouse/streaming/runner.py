"""Run a stream in micro-batches with exactly-once writes.

These jobs must count each event once, however late or often it arrives, which a watermark cannot guarantee. State is
therefore kept in output tables, and every write carries the batch's idempotency token, so a batch retried after a
restart writes no duplicates.
"""

import threading
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyhouse.plans.frames import materialize
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Store, Table, make_idempotency_token

BatchHandler = Callable[[DataFrame, Store, str], None]


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger interval. By default, the stream processes all available data in one batch and stops."""

    files_per_batch: int | None = None
    trigger_seconds: int | None = None


SINGLE_BATCH_TRIGGER = Pace()


class StreamRun:
    """The source, output and checkpoint locations of one streaming job."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        output_dir: str | None,
        checkpoint_dir: str | None,
        pace: Pace,
    ):
        self.shop = Shop(spark, data_dir)
        self.store = Store(spark, output_dir)
        self.checkpoint_dir = checkpoint_dir or f"{self.store.path}/_checkpoints/{name}"
        self.pace = pace
        self._started = time.monotonic()

    def running_for(self) -> timedelta:
        """Return the elapsed run time, or zero for an ``availableNow`` run, which reports as of a single point in time."""
        return timedelta(
            seconds=time.monotonic() - self._started if self.pace.trigger_seconds else 0
        )

    def stream(self, table: str) -> DataFrame:
        """Read an input table as a stream."""
        return self.shop.stream(table, self.pace.files_per_batch)

    def consume(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        timer: Callable[[], None] = lambda: None,
    ) -> None:
        """Call ``handler`` with each micro-batch, the store and the batch's idempotency token until the query terminates.

        ``timer`` is called between batches once per trigger interval, even if no data arrives, and again at the end.
        """
        write_lock = threading.Lock()

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with write_lock:
                handler(batch, self.store, make_idempotency_token(query_id, batch_id))

        seconds = self.pace.trigger_seconds
        trigger = (
            {"processingTime": f"{seconds} seconds"}
            if seconds
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        query = writer.start(checkpointLocation=self.checkpoint_dir)
        try:
            while seconds and not query.awaitTermination(seconds):
                with write_lock:
                    timer()
            query.awaitTermination()
        finally:
            query.stop()
        timer()


def deduplicate_across_batches(
    batch: DataFrame,
    store: Store,
    name: str,
    token: str,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Append the distinct rows not seen in any earlier batch to the state table ``name``, and return them.

    Rows need a ``day`` column, which is used for file skipping. If given, ``id_columns`` must identify a row within its
    day and are compared instead of the full row. A retried batch returns the same result.
    """
    seen_table = store.table(name, lookup_by="day")
    new_rows = batch.distinct()
    keys = ["day", *id_columns] if id_columns else batch.columns
    if seen_table.exists():
        new_rows = materialize(new_rows)
        # Find the duplicates first so Spark can match the stored rows against a small batch without shuffling them.
        duplicates = seen_table.read_matching(new_rows.select(keys)).select(
            struct(*keys).alias("_repeat")
        )
        new_rows = new_rows.join(
            duplicates, struct(*keys) == col("_repeat"), "left_anti"
        )
    seen_table.append(new_rows, token)
    return seen_table.read_written(token)


def add_to_totals(
    increments: DataFrame, totals: Table, key: str, token: str
) -> DataFrame:
    """Add a batch's increments to a table with one row per period, and return the updated totals."""
    metric_types = {name: dtype for name, dtype in increments.dtypes if name != key}
    combined = totals.read().unionByName(increments) if totals.exists() else increments
    sums = (F.sum(name).cast(dtype).alias(name) for name, dtype in metric_types.items())
    totals.replace(combined.groupBy(key).agg(*sums), token)
    return totals.read()
