"""Experiment variant assignment for customers and sessions."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    to_date,
)

from tallyhouse.functions.columns import first_match, all_not_null, hash_bucket
from tallyhouse.functions.events import first_event, has_event_type
from tallyhouse.plans.frames import MAX_BROADCAST_ROWS, materialize

EVEN_SPLIT = {"A": 50, "B": 50}
_EXPERIMENTS_PER_LIST = 1_000


def assign_variants(
    customers: DataFrame, experiments: DataFrame, split: Mapping[str, int] | None = None
) -> DataFrame:
    """Assign each customer a variant in every experiment. ``split`` maps variants to traffic percentages.

    The variant depends only on a hash of the experiment and customer ID, so assignment is deterministic and
    independent across experiments.
    """
    split = split or EVEN_SPLIT
    if sum(split.values()) != 100:
        raise ValueError("The variants' percentages must add up to 100.")
    experiment_names = materialize(experiments.select("experiment").dropna().distinct())
    experiment_count = experiment_names.count()
    batch_count = max(1, math.ceil(experiment_count / _EXPERIMENTS_PER_LIST))
    batches = experiment_names.groupBy(
        pmod(F.hash("experiment"), batch_count).alias("list")
    ).agg(collect_list("experiment").alias("experiments"))
    pairs = (
        customers.select(
            "customer_id", explode(sequence(lit(0), lit(batch_count - 1))).alias("list")
        )
        .join(
            broadcast(batches) if experiment_count <= MAX_BROADCAST_ROWS else batches,
            "list",
        )
        .select(explode("experiments").alias("experiment"), "customer_id")
    )
    upper_bounds = zip(split, accumulate(split.values()))
    return pairs.withColumn(
        "bucket", hash_bucket(100, "experiment", "customer_id")
    ).withColumn(
        "variant",
        first_match(
            {variant: col("bucket") < bound for variant, bound in upper_bounds}
        ),
    )


def get_exposed_sessions(events: DataFrame) -> DataFrame:
    """Return the first variant seen and the first and last exposure dates per session and experiment."""
    exposures = events.filter(
        has_event_type("exposure") & all_not_null("session_id", "experiment", "variant")
    )
    return exposures.groupBy("session_id", "experiment").agg(
        first_event("variant")["variant"].alias("variant"),
        to_date(F.min("event_time")).alias("first_exposed"),
        to_date(F.max("event_time")).alias("last_exposed"),
    )
