"""Star ratings and helpfulness votes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.functions.columns import all_of
from tallyhouse.functions.events import has_status
from tallyhouse.functions.numbers import mean, or_zero, safe_divide
from tallyhouse.plans.frames import with_columns_evaluated_once

STAR_RATINGS = range(1, 6)


def summary(reviews: DataFrame) -> DataFrame:
    """Compute the count, mean rating, verified count and star distribution of each product's approved reviews."""
    star_bucket = least(
        greatest(floor("rating"), lit(STAR_RATINGS[0])), lit(STAR_RATINGS[-1])
    )
    return (
        reviews.filter(has_status("approved"))
        .groupBy("product_id")
        .agg(
            count("*").alias("review_count"),
            mean("rating").alias("avg_rating"),
            count_if("is_verified_purchase").alias("verified_count"),
            array(*(count_if(star_bucket == rating) for rating in STAR_RATINGS)).alias(
                "stars"
            ),
        )
    )


def compute_helpfulness_votes(reviews: DataFrame) -> DataFrame:
    """Count the active helpfulness votes on each review. Repeating the same vote toggles it off.

    Vote events are stored in an array on each review, so they are replayed within the row without a shuffle.
    """

    def to_sortable_event(vote: Column, index: Column) -> Column:
        is_complete = all_of(
            vote[name].isNotNull() for name in ("voter", "helpful", "voted_at")
        )
        event = struct(
            vote["voter"].alias("voter"),
            vote["voted_at"],
            index,
            vote["helpful"].alias("helpful"),
        )
        return when(is_complete, event)

    def apply_vote(acc: Column, event: Column) -> Column:
        previous_vote = when(acc["voter"] == event["voter"], acc["vote"])
        new_vote = when(~previous_vote.eqNullSafe(event["helpful"]), event["helpful"])
        return struct(
            event["voter"].alias("voter"),
            new_vote.alias("vote"),
            (
                acc["total"]
                + new_vote.isNotNull().cast("int")
                - previous_vote.isNotNull().cast("int")
            ).alias("total"),
            (
                acc["helpful"]
                + or_zero(new_vote.cast("int"))
                - or_zero(previous_vote.cast("int"))
            ).alias("helpful"),
        )

    initial_state = struct(lit(None), lit(None), lit(0), lit(0))
    initial_state = initial_state.cast(
        "struct<voter string, vote boolean, total long, helpful long>"
    )
    vote_events = sort_array(array_compact(transform("votes", to_sortable_event)))
    return with_columns_evaluated_once(
        reviews, tally=aggregate(vote_events, initial_state, apply_vote)
    ).select(
        "review_id",
        or_zero("tally.total").alias("total_votes"),
        or_zero("tally.helpful").alias("helpful_votes"),
        (100 * safe_divide("tally.helpful", "tally.total")).alias("helpful_percentage"),
    )
