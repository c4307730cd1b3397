"""Purchase funnel conversion and drop-off analysis."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_date,
    when,
)

from tallyhouse.functions.columns import lookup, explode_rows, or_unknown, all_not_null
from tallyhouse.functions.events import EVENT_ORDER, first_event, has_event_type
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.functions.times import MINUTE, elapsed
from tallyhouse.operators.common import with_product, with_shopper
from tallyhouse.plans.frames import materialize, union_all, with_columns_evaluated_once
from tallyhouse.plans.ordered import split_hot_keys
from tallyhouse.plans.ranking import first_per_key

PURCHASE_STEPS = (
    "page_view",
    "product_view",
    "add_to_cart",
    "checkout_started",
    "payment_initiated",
    "purchase",
)
SHOPPING_STAGES = (
    "page_view",
    "product_view",
    "add_to_cart",
    "checkout_started",
    "purchase",
)


def session_progress(
    events: DataFrame, steps: Sequence[str] = PURCHASE_STEPS
) -> DataFrame:
    """Return one row per session that entered the funnel, with the ``times`` at which it reached each step in order.

    Steps must be distinct. A step is reached at the first event of its type after the previous step's event. Also
    returns the entry event's device and traffic source, the second step's product, and the first known customer.

    A regular session's events are collected into one array and sorted. To handle skew, hot sessions are first reduced
    in parallel to the few events at which they reach a step.
    """
    has_customer = all_not_null("customer_id")
    step = col("step")
    relevant_events = events.filter(
        all_not_null("session_id") & (has_event_type(*steps) | has_customer)
    ).select(
        *(
            "session_id",
            *EVENT_ORDER,
            "customer_id",
            "product_id",
            "device_type",
            "traffic_source",
        ),
        lookup(
            "event_type",
            {name: step_number for step_number, name in enumerate(steps, 1)},
        ).alias("step"),
    )
    bounded_events, hot_events = split_hot_keys(relevant_events, ["session_id"])
    if hot_events is not None:
        bounded_events = bounded_events.unionByName(
            _select_funnel_events(materialize(hot_events), len(steps))
        )
    sessions = bounded_events.groupBy("session_id").agg(
        collect_list(when(step > 0, struct(*EVENT_ORDER, step, "product_id"))).alias(
            "events"
        ),
        first_event("device_type", "traffic_source", where=step == 1).alias("entry"),
        first_event("customer_id", where=has_customer)["customer_id"].alias(
            "customer_id"
        ),
    )

    def append_if_next_step(acc: Column, event: Column) -> Column:
        return when(event["step"] == size(acc) + 1, array_append(acc, event)).otherwise(
            acc
        )

    reached_steps = aggregate(
        sort_array("events"), F.slice("events", 1, 0), append_if_next_step
    )
    return with_columns_evaluated_once(
        sessions.filter(all_not_null("entry")), reached=reached_steps
    ).select(
        "session_id",
        col("reached.event_time").alias("times"),
        "entry.device_type",
        "entry.traffic_source",
        get("reached", 1)["product_id"].alias("product_id"),
        "customer_id",
    )


def _select_funnel_events(events: DataFrame, step_count: int) -> DataFrame:
    """Select each session's first event with a customer ID and the event at which it reaches each step."""
    selected_dfs = [
        first_per_key(
            events.filter(all_not_null("customer_id")), ["session_id"], EVENT_ORDER
        )
    ]
    candidates = events
    for step_number in range(1, step_count + 1):
        step_events = materialize(
            first_per_key(
                candidates.filter(col("step") == step_number),
                ["session_id"],
                EVENT_ORDER,
            )
        )
        selected_dfs.append(step_events)
        # Safe to broadcast: one row per hot session, and the number of hot sessions is small and bounded.
        step_positions = broadcast(
            step_events.select("session_id", struct(*EVENT_ORDER).alias("place"))
        )
        candidates = (
            events.join(step_positions, "session_id")
            .filter(struct(*EVENT_ORDER) > col("place"))
            .drop("place")
        )
    return union_all(selected_dfs)


def ordered_funnel(
    events: DataFrame,
    shoppers: DataFrame,
    products: DataFrame,
    steps: Sequence[str] = PURCHASE_STEPS,
) -> DataFrame:
    """Count daily sessions and drop-offs at each step by device, traffic source, customer segment and category."""
    sessions = with_product(
        with_shopper(session_progress(events, steps), shoppers, "segment"),
        products,
        "category_id",
    )
    dimensions = {
        "device": "device_type",
        "source": "traffic_source",
        "segment": "segment",
        "category": "category_id",
    }
    dimension_rows = (
        {"dimension": name, "dimension_value": or_unknown(column)}
        for name, column in dimensions.items()
    )
    session_steps = sessions.select("times", explode_rows(*dimension_rows)).select(
        "*", posexplode("times").alias("index", "time")
    )

    step = col("index") + 1
    group_cols = ["day", "dimension", "dimension_value"]
    step_metrics = (
        session_steps.withColumn("day", to_date(get("times", 0)))
        .groupBy(*group_cols, step.alias("step"))
        .agg(
            count("*").alias("sessions"),
            count_if((step == size("times")) & (step < len(steps))).alias("dropped"),
            avg(elapsed(get("times", col("index") - 1), "time")).alias("avg_seconds"),
        )
    )
    step_rate = safe_divide(
        "sessions",
        lag("sessions").over(Window.partitionBy(*group_cols).orderBy("step")),
    )
    return step_metrics.select(
        *group_cols,
        "step",
        "sessions",
        "dropped",
        step_rate.alias("step_rate"),
        "avg_seconds",
    )


def stage_reach(
    events: DataFrame, stages: Sequence[str] = SHOPPING_STAGES
) -> DataFrame:
    """Count daily sessions that reach each stage in any order, with their rate relative to the first stage."""
    sessions = (
        events.filter(col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            to_date(F.min("event_time")).alias("day"),
            *(F.max(has_event_type(stage)).alias(stage) for stage in stages),
        )
    )
    daily_counts = sessions.groupBy("day").agg(
        *(count_if(stage).alias(stage) for stage in stages)
    )
    stage_rows = (
        {"stage": stage, "sessions": col(stage), "rate": safe_divide(stage, stages[0])}
        for stage in stages
    )
    return daily_counts.select("day", explode_rows(*stage_rows))


def dropoff_causes(events: DataFrame, window: timedelta = 30 * MINUTE) -> DataFrame:
    """Count abandoned checkouts by day and cause, based on errors within ``window`` of the checkout start."""
    dropoffs = materialize(
        events.filter(
            col("session_id").isNotNull()
            & has_event_type("checkout_started", "purchase")
        )
        .groupBy("session_id")
        .agg(
            F.min("event_time").alias("checkout_at"),
            F.max(has_event_type("purchase")).alias("bought"),
        )
        .filter(~col("bought"))
        .select("session_id", "checkout_at", to_date("checkout_at").alias("day"))
    )
    cause = when(has_event_type("error"), or_unknown("error_code")).otherwise(
        col("event_type")
    )
    causes = (
        events.filter(has_event_type("error", "payment_failed"))
        .join(dropoffs, "session_id")
        .filter(
            col("event_time").between(col("checkout_at"), col("checkout_at") + window)
        )
        .select("session_id", cause.alias("cause"))
        .distinct()
    )
    return (
        dropoffs.join(causes, "session_id", "left")
        .groupBy("day", coalesce("cause", lit("none")).alias("cause"))
        .agg(count("*").alias("sessions"))
        .join(dropoffs.groupBy("day").count(), "day")
        .select(
            "day", "cause", "sessions", safe_divide("sessions", "count").alias("share")
        )
    )
