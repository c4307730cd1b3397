"""Effective price lookup, price rule application and dynamic price proposals."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    least,
    lit,
    min_by,
    sort_array,
    struct,
    unix_micros,
    when,
)

from tallyhouse.functions.columns import (
    first_match,
    null_as_false,
    lookup,
    explode_rows,
    all_not_null,
)
from tallyhouse.functions.commerce import is_effective_at, is_active_product
from tallyhouse.functions.numbers import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    exact,
    percent_of,
    whole,
)
from tallyhouse.functions.times import DAY
from tallyhouse.operators.common import (
    join_order_lines,
    placed_orders,
    available_stock_by,
    with_product,
    with_shopper,
)
from tallyhouse.operators.pricing.currency import HOME_CURRENCY
from tallyhouse.plans.frames import (
    prepare_skew_join_lookup,
    broadcast_if_small,
    materialize,
)
from tallyhouse.plans.lookback import asof_join_bounded
from tallyhouse.plans.ordered import get_hot_key_threshold
from tallyhouse.plans.rules import (
    get_active_rules,
    matches_condition,
    covers_type,
    highest_priority_first,
    in_bounds,
    in_force_at,
    with_rules,
)

# Price multiplier per demand band, maximum stock for clearance of unsold products, and minimum markup on cost.
PRICE_BAND_MULTIPLIERS = {"surge": "1.10", "clearance": "0.85", "normal": "1.00"}
CLEARANCE_STOCK_THRESHOLD = 10
MIN_MARKUP = "1.10"

_LISTED_PRICES = 100
_MAX_LONG = 2**63 - 1


def enrich_order_lines(
    orders: DataFrame, lines: DataFrame, products: DataFrame, shoppers: DataFrame
) -> DataFrame:
    """Enrich order lines with the order, product and shopper columns used by price, promotion and tax rules."""
    enriched_orders = with_shopper(orders, shoppers, "customer_group")
    return join_order_lines(
        enriched_orders,
        with_product(lines, products, "product_type"),
        "created_at",
        "ship_to",
        "customer_group",
    )


def with_list_price(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the ``price_id`` and ``list_unit_price`` effective at each line's ``created_at``, or nulls if none match.

    The most specific scope takes precedence: SKU and warehouse, SKU, warehouse, then product. Within a scope, the
    unexpired price with the latest start is used. Short price histories are joined to the lines as arrays; long ones
    use an as-of join to avoid a many-to-many join on popular products.
    """

    def matches_line(price: Column) -> Column:
        in_scope = matches_condition(price, "sku", "sku") & matches_condition(
            price, "warehouse_id", "warehouse_id"
        )
        return in_scope & in_force_at(price, "created_at")

    active_prices = prices.filter(
        col("is_active") & (col("currency") == HOME_CURRENCY)
    ).withColumn(
        "price",
        struct("price_id", least("base_price", "sale_price").alias("list_unit_price")),
    )
    has_long_history = col("count") > min(_LISTED_PRICES, get_hot_key_threshold(prices))
    hot_keys = broadcast_if_small(
        materialize(
            active_prices.groupBy("product_id").count().filter(has_long_history)
        )
    )
    precedence = (
        all_not_null("sku"),
        all_not_null("warehouse_id"),
        "effective_from",
        "price",
    )
    price_entry = struct(*precedence, "effective_to", "sku", "warehouse_id")
    price_arrays = active_prices.join(hot_keys, "product_id", "left_anti").groupBy(
        "product_id"
    )
    price_arrays = prepare_skew_join_lookup(
        price_arrays.agg(
            sort_array(collect_list(price_entry), asc=False).alias("listed")
        )
    )
    priced_lines = lines.join(price_arrays, "product_id", "left").withColumn(
        "price", get(F.filter("listed", matches_line), 0)["price"]
    )
    if not hot_keys.isEmpty():
        matched_prices = _search_price_histories(
            *(
                df.join(hot_keys, "product_id", "left_semi")
                for df in (lines, active_prices)
            )
        )
        priced_lines = priced_lines.join(matched_prices, "line_id", "left").withColumn(
            "price", coalesce("price", "found")
        )
    return priced_lines.select(*lines.columns, "price.*")


def with_effective_price(
    probes: DataFrame, prices: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Add the most recently started ``price`` effective at each probe's ``moment``. Probe rows must be distinct."""
    # Negate end times to express ``effective_to > moment`` as ``price bound <= probe bound``.
    bounded_probes = probes.withColumns(
        {"price_id": lit(_MAX_LONG), "bound": -unix_micros("moment") - 1}
    )
    history = prices.select(
        *join_keys,
        col("effective_from").alias("moment"),
        "price_id",
        (-coalesce(unix_micros("effective_to"), lit(_MAX_LONG))).alias("bound"),
        "price",
    )
    return asof_join_bounded(
        bounded_probes, history, join_keys, ["moment", "price_id"], "bound", "price"
    ).drop("price_id", "bound")


def _search_price_histories(lines: DataFrame, prices: DataFrame) -> DataFrame:
    sku = col("sku")
    warehouse = col("warehouse_id")
    scopes = [(sku, warehouse), (sku, None), (None, warehouse), (None, None)]
    exploded_scopes = explode_rows(
        *(
            {"scope": rank, "sku": scope[0], "warehouse_id": scope[1]}
            for rank, scope in enumerate(scopes)
        )
    )
    probes = lines.select(
        "line_id", "product_id", exploded_scopes, col("created_at").alias("moment")
    )
    matched_prices = with_effective_price(
        probes, prices, ["product_id", "sku", "warehouse_id"]
    )
    return (
        matched_prices.filter(all_not_null("price"))
        .groupBy("line_id")
        .agg(min_by("price", "scope").alias("found"))
    )


def price_lines(lines: DataFrame, prices: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``start_total`` from the price list and ``final_total`` after volume discounts and other price rules.

    Rules are applied sequentially, highest priority first. Both totals are null for lines without a price.
    """

    def matches_line(rule: Column) -> Column:
        matches_group = matches_condition(rule, "customer_group", "customer_group")
        return (
            in_bounds(rule, "quantity")
            & covers_type(rule, "product_type")
            & matches_group
        )

    def apply_rule(amount: Column, rule: Column) -> Column:
        value = rule["rule_value"]
        discounted = when(
            rule["operation"] == "percent_off", percent_of(amount, 100 - value)
        )
        return greatest(discounted.otherwise(whole(amount - value)), lit(0)).cast(
            MONEY_TOTAL_TYPE
        )

    is_valid_rule = col("operation").isin("percent_off", "amount_off") & all_not_null(
        "rule_value"
    )
    condition_fields = ("min_value", "max_value", "product_types", "customer_group")
    fields = [
        highest_priority_first(),
        "rule_id",
        "operation",
        "rule_value",
        *condition_fields,
    ]
    priced_lines = with_list_price(lines, prices)
    return (
        with_rules(
            priced_lines,
            get_active_rules(rules, "price").filter(is_valid_rule),
            "created_at",
            fields,
            matches_line,
        )
        .withColumn(
            "start_total",
            (col("quantity") * col("list_unit_price")).cast(MONEY_TOTAL_TYPE),
        )
        .withColumn(
            "final_total",
            when(
                all_not_null("price_id"), aggregate("rules", "start_total", apply_rule)
            ),
        )
        .drop("rules", "list_unit_price")
    )


def build_warehouse_offers(
    inventory: DataFrame,
    prices: DataFrame,
    as_of: datetime,
    currency: str = HOME_CURRENCY,
) -> DataFrame:
    """Return available stock and current price per product and stocking warehouse, dropping rows without a price.

    A warehouse-specific price overrides the global price. The global base price is also returned as ``global_price``.
    """
    current_prices = (
        prices.filter(
            is_effective_at(as_of)
            & (col("currency") == currency)
            & ~all_not_null("sku")
        )
        .groupBy("product_id", "warehouse_id")
        .agg(
            F.max(
                struct("effective_from", "price_id", "base_price", "sale_price")
            ).alias("local")
        )
    )
    global_prices = current_prices.filter(~all_not_null("warehouse_id")).select(
        "product_id", col("local").alias("global")
    )
    return (
        available_stock_by(inventory, "product_id", "warehouse_id")
        .join(current_prices, ["product_id", "warehouse_id"], "left")
        .join(global_prices, "product_id", "left")
        .withColumn("price", coalesce("local", "global"))
        .filter(all_not_null("price"))
        .withColumn("global_price", col("global.base_price"))
        .select(
            "product_id",
            "warehouse_id",
            "stock",
            "price.base_price",
            "price.sale_price",
            "global_price",
        )
    )


def propose_prices(
    products: DataFrame,
    inventory: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    as_of: datetime,
    lookback_days: int = 30,
) -> DataFrame:
    """Propose increases where recent demand exceeds stock and markdowns for low unsold stock, with a minimum markup."""
    recent_sales = join_order_lines(
        placed_orders(orders, as_of - lookback_days * DAY, as_of), lines
    )
    stock, demand = col("stock"), col("demand")
    band = first_match(
        {
            "surge": (stock > 0) & (demand > stock),
            "clearance": stock.between(1, CLEARANCE_STOCK_THRESHOLD) & (demand == 0),
        },
        "normal",
    )
    adjusted_price = col("list_price") * lookup(
        "band", {name: exact(factor) for name, factor in PRICE_BAND_MULTIPLIERS.items()}
    )
    price_floor = col("cost_price") * exact(MIN_MARKUP)
    return (
        products.filter(is_active_product() & all_not_null("list_price"))
        .join(available_stock_by(inventory, "product_id"), "product_id", "left")
        .join(
            recent_sales.groupBy("product_id").agg(F.sum("quantity").alias("demand")),
            "product_id",
            "left",
        )
        .fillna(0, ["stock", "demand"])
        .withColumn("band", band)
        .withColumns(
            {
                "new_price": whole(greatest(adjusted_price, price_floor)).cast(
                    MONEY_TYPE
                ),
                "floored": null_as_false(price_floor > adjusted_price),
            }
        )
        .select("product_id", "stock", "demand", "band", "new_price", "floored")
    )
