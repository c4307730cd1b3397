"""Privacy jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from tallyhouse.functions.times import SNAPSHOT
from tallyhouse.operators.privacy import personal_data, retention
from tallyhouse.plans.frames import materialize, union_all
from tallyhouse.sources.shop import Shop
from tallyhouse.sources.store import Store


def pii_masking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish date-partitioned ``masked_events`` for analysts and daily unmasked IP counts in ``unmasked_addresses``."""
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    masked = personal_data.masked_events(shop.storefront, shop.shoppers)
    published = store.publish(
        "masked_events", masked, partition_by=["date"], bulk=True, clustered=True
    )
    audit = published.groupBy("date").agg(
        count_if("was_unmasked").alias("unmasked_addresses")
    )
    store.table("unmasked_addresses").replace(audit)
    return published.select(
        "event_id", "ip_address", "user_agent", "email", "first_name", "was_unmasked"
    )


def customer_erasure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``shoppers`` and ``shop_orders`` with personal data removed for shoppers who requested erasure.

    ``erasure_log`` is written first so that its counts are preserved if the job fails between the two table writes.
    """
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    shoppers = store.working_copy("shoppers", shop.shoppers, "customer_id")
    orders = store.working_copy("shop_orders", shop.orders, "order_id")
    erasure_log = materialize(personal_data.erasure_log(shoppers, orders))
    store.table("erasure_log").append_new(erasure_log, ["customer_id"])
    store.table("shop_orders").replace(personal_data.anonymise_orders(orders, shoppers))
    published = store.publish("shoppers", personal_data.anonymise_shoppers(shoppers))
    is_erased = personal_data.has_privacy_request("erase").alias("erased")
    accounts = published.select("customer_id", is_erased, *personal_data.ERASED_COLUMNS)
    return accounts.join(erasure_log, "customer_id", "left").fillna(
        {"orders_cleared": 0}
    )


def customer_data_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process data portability requests, writing one JSON line per requester to ``customer_exports``."""
    shop = Shop(spark, data_dir)
    records = materialize(
        personal_data.build_export_records(
            shop.shoppers, shop.orders, shop.service, shop.reviews
        )
    )
    Store(spark, output_dir).table("customer_exports", file_format="text").replace(
        records.select("document")
    )
    return records


def data_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = SNAPSHOT,
) -> DataFrame:
    """Enforce retention policies on the ``retained_*`` tables, moving expired orders to ``archived_shop_orders``."""
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)

    def load_dataset(dataset: str) -> DataFrame:
        return (
            materialize(retention.carts(shop.storefront))
            if dataset == "carts"
            else shop.read(dataset)
        )

    policies = retention.build_standard_policies(as_of)
    return union_all(
        retention.enforce_policy(policy, load_dataset(policy.dataset), store)
        for policy in policies
    )
