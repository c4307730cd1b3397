"""Message channel eligibility, delivery metrics and conversion tracking."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, to_date

from tallyhouse.functions.columns import null_as_false, or_unknown, all_not_null
from tallyhouse.functions.commerce import not_deleted
from tallyhouse.functions.events import EVENT_ORDER, first_event, has_status, has_topic
from tallyhouse.functions.numbers import share
from tallyhouse.functions.times import HOUR
from tallyhouse.operators.common import placed_orders, with_shopper
from tallyhouse.plans.frames import materialize
from tallyhouse.plans.lookback import aggregate_as_of
from tallyhouse.plans.ordered import running_max
from tallyhouse.plans.ranking import top_per_key
from tallyhouse.plans.reporting import rollup

CONVERSION_WINDOW = 48 * HOUR

# Push notifications are restricted to these local hours, and marketing pushes have a daily frequency cap.
LOCAL_UTC_OFFSET = 7 * HOUR
PUSH_HOURS = (8, 21)
MAX_DAILY_MARKETING_PUSHES = 3

_EMAIL_PATTERN = r"\A[^@ ]+@[^@ ]+\z"
_PHONE_PATTERN = r"\A\+?[0-9]{8,15}\z"
_OUTCOMES = ("delivered", "failed", "bounced", "complained", "unsubscribed")


def check_channel_eligibility(events: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Flag email, SMS and push eligibility per queued message. Urgent messages fall back to SMS even without opt-in."""
    queued = (
        events.filter(has_topic("message", "queued"))
        .groupBy("entity_key")
        .agg(first_event("customer_id", "reason").alias("first"))
        .select("entity_key", "first.*")
    )
    enriched = with_shopper(
        queued,
        shoppers.filter(not_deleted()),
        (col("email_opt_in") & col("email").rlike(_EMAIL_PATTERN)).alias("takes_email"),
        col("phone").rlike(_PHONE_PATTERN).alias("has_phone"),
        "sms_opt_in",
        "push_opt_in",
    )
    local_time = col("event_time") + LOCAL_UTC_OFFSET
    email_allowed = null_as_false("takes_email")
    sms_allowed = col("sms_opt_in") | ((col("reason") == "urgent") & ~email_allowed)
    channels = materialize(
        enriched.select(
            *queued.columns,
            to_date(local_time).alias("local_day"),
            email_allowed.alias("by_email"),
            null_as_false(col("has_phone") & sms_allowed).alias("by_sms"),
            null_as_false(
                col("push_opt_in") & hour(local_time).between(*PUSH_HOURS)
            ).alias("may_push"),
        )
    )
    is_marketing = null_as_false(col("reason") == "marketing")
    marketing_pushes = channels.filter(col("may_push") & is_marketing)
    capped_pushes = top_per_key(
        marketing_pushes,
        ["customer_id", "local_day"],
        EVENT_ORDER,
        MAX_DAILY_MARKETING_PUSHES,
    )
    push_allowed = col("may_push") & (~is_marketing | all_not_null("position"))
    return channels.join(
        capped_pushes.select("entity_key", "position"), "entity_key", "left"
    ).select("entity_key", "by_email", "by_sms", push_allowed.alias("by_push"))


def with_conversion(
    messages: DataFrame, purchases: DataFrame, keys: list[str], window: timedelta
) -> DataFrame:
    """Add a ``converted`` flag: true if a purchase matching ``keys`` was created within ``window`` after ``sent_at``."""
    purchase_times = purchases.filter(all_not_null(*keys)).select(
        *keys, "created_at", col("created_at").alias("deadline")
    )
    probes = messages.withColumn("deadline", col("sent_at") + window)
    joined = aggregate_as_of(
        probes, purchase_times, keys, ["deadline"], bought_at=running_max("created_at")
    )
    return joined.select(
        *messages.columns,
        null_as_false(col("bought_at") > col("sent_at")).alias("converted"),
    )


def build_delivery_report(
    events: DataFrame, orders: DataFrame, window: timedelta = CONVERSION_WINDOW
) -> DataFrame:
    """Roll up delivery, open, click and conversion metrics by channel and provider, by channel and overall."""
    statuses = (*_OUTCOMES, "opened", "clicked")
    messages = (
        events.filter(has_topic("message"))
        .groupBy("entity_key")
        .agg(
            first_event(
                "customer_id", "method", "provider", where=has_status("sent")
            ).alias("sending"),
            *(F.max(has_status(status)).alias(status) for status in statuses),
        )
    )
    sent = messages.filter(all_not_null("sending")).select(
        "sending.customer_id",
        col("sending.event_time").alias("sent_at"),
        or_unknown("sending.method").alias("channel"),
        or_unknown("sending.provider").alias("provider"),
        *statuses,
    )
    return rollup(
        with_conversion(sent, placed_orders(orders), ["customer_id"], window),
        ["channel", "provider"],
        count("*").alias("sent"),
        *(count_if(outcome).alias(outcome) for outcome in _OUTCOMES),
        share("delivered").alias("delivery_rate"),
        share("opened", among="delivered").alias("open_rate"),
        share("clicked", among="delivered").alias("click_rate"),
        share("converted").alias("conversion_rate"),
    )
