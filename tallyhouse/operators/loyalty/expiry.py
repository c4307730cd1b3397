"""FIFO redemption of loyalty points and expiry of unspent points.

Redemptions are tracked as offsets into a customer's cumulative redeemed points. A lot can cover the range from the
offset at which it was earned (``opens``) to the offset at which it expires (``closes``). Lots are consumed in order,
each resuming from the previous lot's end offset, so that offset is the only state needed between lots.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    element_at,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.columns import null_as_false, explode_rows, all_not_null
from tallyhouse.functions.events import deduplicate_events, has_status, has_topic
from tallyhouse.functions.numbers import floor_div, total
from tallyhouse.functions.times import DAY
from tallyhouse.plans.frames import broadcast_if_small, materialize, union_all
from tallyhouse.plans.ordered import (
    get_hot_key_threshold,
    running_count,
    running_sum,
    scan,
)

EXPIRY_NOTICE_PERIOD = 30 * DAY

# Chunk size as a multiple of the session's hot key threshold. A chunk (the ``leg`` column) is the slice of one
# customer's lots that a single task processes.
_CHUNK_FACTOR = 4
_CHUNK_KEYS = ["customer_id", "leg"]
_LOTS_PER_FOLD = 256


def transactions(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return deduplicated earn and redeem transactions before ``as_of``."""
    is_valid = (
        has_topic("points", "earn", "redeem")
        & all_not_null("customer_id")
        & (col("quantity") > 0)
    )
    past_events = events.filter(is_valid & (col("event_time") < as_of))
    return deduplicate_events(
        past_events, "customer_id", "event_time", "status", "quantity", "due_at"
    )


def settle_lots(history: DataFrame) -> DataFrame:
    """Allocate redemptions to earned lots in FIFO order and return each lot with its ``spent`` points.

    Very long histories are split into chunks that are processed in parallel from estimated start offsets. The results
    refine the estimates, and chunks are recomputed until each starts at the previous chunk's end offset. At least one
    more chunk converges in every iteration, and usually most of them do.
    """
    chunk_size = _CHUNK_FACTOR * get_hot_key_threshold(history)
    lots = _compute_lot_ranges(history).withColumn(
        "leg", floor_div(col("number") - 1, chunk_size)
    )
    settled = materialize(_consume_lots(lots.withColumn("start", lit(0))))
    first_chunks = settled.filter(col("leg") == 0)
    later_chunks = settled.filter(col("leg") > 0)
    is_chunk_end = col("number") == (col("leg") + 1) * chunk_size
    starts = changed_starts = materialize(
        _predict_chunk_starts(settled.filter(is_chunk_end))
    )
    while not changed_starts.isEmpty():
        changed_starts = broadcast_if_small(changed_starts)
        recomputed = _consume_lots(
            later_chunks.select(lots.columns).join(changed_starts, _CHUNK_KEYS)
        )
        later_chunks = materialize(
            later_chunks.join(changed_starts, _CHUNK_KEYS, "left_anti")
            .unionByName(recomputed)
            .hint("rebalance")
        )
        prev_starts = starts
        starts = materialize(
            _predict_chunk_starts(
                first_chunks.unionByName(later_chunks).filter(is_chunk_end)
            )
        )
        changed_starts = starts.subtract(prev_starts)
    return first_chunks.unionByName(later_chunks).select(
        "customer_id", "event_id", "quantity", "due_at", "spent"
    )


def _predict_chunk_starts(chunk_ends: DataFrame) -> DataFrame:
    """Estimate each chunk's start offset from the end offset of the previous chunk.

    Assumes that a chunk's end offset shifts with its start offset if ``follows`` is true, and is fixed otherwise.
    """

    def append_next_start(acc: Column, chunk: Column) -> Column:
        shift = when(chunk["follows"], element_at(acc, -1) - chunk["start"]).otherwise(
            0
        )
        return array_append(acc, chunk["reached"] + shift)

    chunks = sort_array(collect_list(struct("leg", "start", "reached", "follows")))
    starts = aggregate(chunks, lit([0]).cast("array<long>"), append_next_start)
    return chunk_ends.groupBy("customer_id").agg(
        posexplode(starts).alias("leg", "start")
    )


def _compute_lot_ranges(history: DataFrame) -> DataFrame:
    is_earn = has_status("earn")
    is_expiry = col("expires")
    timeline_rows = explode_rows(
        {"at": col("event_time"), "expires": False},
        {"at": col("due_at"), "expires": True},
    )
    running_totals = scan(
        history.select("*", timeline_rows).filter(is_earn | ~is_expiry),
        ["customer_id"],
        [asc_nulls_last("at"), is_expiry.desc(), "event_id"],
        redeemed=running_sum(when(~is_earn, col("quantity"))),
        lots=running_count(is_earn & ~is_expiry),
    )
    return (
        running_totals.filter(is_earn)
        .groupBy("customer_id", "event_id", "quantity", "due_at")
        .agg(
            F.max(when(~is_expiry, col("lots"))).alias("number"),
            F.max(when(~is_expiry, col("redeemed"))).alias("opens"),
            F.max(when(is_expiry, col("redeemed"))).alias("closes"),
        )
    )


def _consume_lots(lots: DataFrame) -> DataFrame:
    """Add ``spent``, the end offset (``reached``) and whether it still shifts with the chunk's start (``follows``).

    A fold that accumulates every intermediate state copies the whole array at each step. To limit that cost, each
    chunk is folded twice: first keeping only the state after each block of lots, and then within each block.
    """

    def build_state(spent: Column, end_offset: Column, tracks_start: Column) -> Column:
        numeric_fields = (
            spent.cast("long").alias("spent"),
            end_offset.cast("long").alias("reached"),
        )
        return struct(*numeric_fields, tracks_start.alias("follows"))

    def consume_lot(state: Column, lot: Column) -> Column:
        start_offset = greatest(state["reached"], lot["opens"])
        spent = greatest(least(lot["quantity"], lot["closes"] - start_offset), lit(0))
        tracks_start = (
            state["follows"]
            & (start_offset == state["reached"])
            & spent.isin(0, lot["quantity"])
        )
        return build_state(spent, start_offset + spent, tracks_start)

    def accumulate_states(
        array_col: str, initial: Column, update: Callable[[Column, Column], Column]
    ) -> Column:
        return aggregate(
            array_col,
            array(initial),
            lambda acc, x: array_append(acc, update(element_at(acc, -1), x)),
        )

    chunk_cols = [*_CHUNK_KEYS, "start"]
    lot_struct = struct("number", *lots.drop("number", *chunk_cols).columns)
    initial_state = build_state(lit(0), col("start"), lit(True))
    block_start_states = accumulate_states(
        "runs", initial_state, lambda acc, block: aggregate(block, acc, consume_lot)
    )
    lot_states = F.slice(
        accumulate_states("run", col("before"), consume_lot), 2, _LOTS_PER_FOLD
    )
    return (
        lots.repartition(*_CHUNK_KEYS)
        .groupBy(*chunk_cols, floor_div("number", _LOTS_PER_FOLD))
        .agg(sort_array(collect_list(lot_struct)).alias("run"))
        .groupBy(*chunk_cols)
        .agg(sort_array(collect_list("run")).alias("runs"))
        .select(
            *chunk_cols,
            inline(arrays_zip("runs", block_start_states)).alias("run", "before")
        )
        .select(*chunk_cols, inline(arrays_zip("run", lot_states)).alias("lot", "turn"))
        .select(*chunk_cols, "lot.*", "turn.*")
    )


def with_remaining_points(
    lots: DataFrame, as_of: datetime, notice_period: timedelta = EXPIRY_NOTICE_PERIOD
) -> DataFrame:
    """Add each lot's unspent points (``remainder``) and its ``has_expired`` and ``expires_soon`` flags."""
    due_at = col("due_at")
    return lots.withColumns(
        {
            "remainder": col("quantity") - col("spent"),
            "has_expired": null_as_false(due_at <= as_of),
            "expires_soon": null_as_false(
                (due_at > as_of) & (due_at < as_of + notice_period)
            ),
        }
    )


def accounts(history: DataFrame, lots: DataFrame) -> DataFrame:
    """Aggregate earned, spent, expired and remaining points per customer, plus redemptions not covered by any lot."""
    redemptions = history.filter(has_status("redeem")).select(
        "customer_id", col("quantity").alias("redeemed")
    )
    remainder = col("remainder")
    return (
        union_all([lots, redemptions])
        .groupBy("customer_id")
        .agg(
            total("quantity").alias("earned"),
            total("spent").alias("spent"),
            (total("redeemed") - total("spent")).alias("uncovered"),
            total(when(col("has_expired"), remainder)).alias("expired"),
            total(when(~col("has_expired"), remainder)).alias("balance"),
            total(when(col("expires_soon"), remainder)).alias("expiring_soon"),
        )
    )
