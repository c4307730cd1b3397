"""Declarative cart-level offers: tiered discounts, highest-priced-item discounts and buy X get Y."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.columns import null_as_false
from tallyhouse.functions.numbers import (
    ceil_div,
    exact,
    floor_div,
    or_zero,
    percent_of,
    total,
    whole,
)
from tallyhouse.plans.frames import prepare_skew_join_lookup, materialize, union_all
from tallyhouse.plans.ordered import key_total, running_sum, scan

_PRICE_LEVEL_KEYS = ["order_id", "unit_price"]


@dataclass(frozen=True)
class ProductFilter:
    """A filter that matches products by type or by ID."""

    types: Sequence[str] = ()
    ids: Sequence[int] = ()

    def include_line(self) -> Column:
        """Return whether a line's product matches the filter."""
        return null_as_false(col("product_type").isin(*self.types)) | col(
            "product_id"
        ).isin(*self.ids)


@dataclass(frozen=True)
class TieredDiscount:
    """A percentage discount on the subtotal, set by the highest threshold the order's ``goods`` or ``units`` reach."""

    measure: str
    percents: Mapping[int, int | str]

    def price(self, lines: DataFrame) -> DataFrame:
        """Return the discounted ``units`` and the ``discount`` for each order."""
        percent = lit(0)
        for threshold, tier_percent in sorted(self.percents.items()):
            percent = when(
                col(self.measure) >= threshold, exact(tier_percent)
            ).otherwise(percent)
        subtotal = F.sum(col("quantity") * col("unit_price"))
        order_totals = lines.groupBy("order_id").agg(
            F.sum("quantity").alias("units"), subtotal.alias("goods")
        )
        return order_totals.select(
            "order_id", "units", percent_of(col("goods"), percent).alias("discount")
        )


@dataclass(frozen=True)
class HighestPricedItemDiscount:
    """A percentage discount on one unit of the order's highest-priced item."""

    percent: int | str

    def price(self, lines: DataFrame) -> DataFrame:
        """Return the discounted ``units`` and the ``discount`` for each order."""
        discount = percent_of(F.max("unit_price"), exact(self.percent))
        return lines.groupBy("order_id").agg(
            lit(1).cast("long").alias("units"), discount.alias("discount")
        )


@dataclass(frozen=True)
class BuyXGetY:
    """An offer where each round uses the ``x`` highest-priced ``buy`` units to make the ``y`` cheapest ``get`` units free.

    Price ties are broken by lowest line ID, each unit is used at most once, and only complete rounds count.
    """

    x: int
    buy: ProductFilter
    y: int
    get: ProductFilter

    def price(self, lines: DataFrame) -> DataFrame:
        """Return the free ``units`` and the ``discount`` for each order.

        Avoids iterating over rounds. Once units matching both filters are allocated to the buy or get side, each side
        has a fixed total. The limiting side sets the number of rounds, and running sums by price select the free units.
        """
        flagged_lines = lines.withColumns(
            {"buys": self.buy.include_line(), "gets": self.get.include_line()}
        )
        allocations = self._supplies(flagged_lines.filter(col("buys") | col("gets")))
        allocation_totals = scan(
            allocations,
            ["order_id"],
            ["unit_price"],
            all_bought=key_total("bought"),
            all_given=key_total("given"),
            cheaper=running_sum("given", inclusive=False),
        )
        num_rounds = least(
            floor_div("all_bought", self.x), floor_div("all_given", self.y)
        )
        free_units = least(
            "given", greatest(num_rounds * self.y - col("cheaper"), lit(0))
        )
        return allocation_totals.groupBy("order_id").agg(
            F.sum(free_units).alias("units"),
            whole(F.sum(free_units * col("unit_price"))).alias("discount"),
        )

    def _supplies(self, lines: DataFrame) -> DataFrame:
        """Allocate units to the buy side (``bought``) and the get side (``given``) per order and price level.

        The buy side consumes units by descending price and the get side by ascending price, so at most one level is
        contested. Only that level's lines are processed sequentially; at other levels, the side that finishes first
        takes all of its eligible units.
        """
        is_buy = col("buys")
        is_get = col("gets")
        quantity = col("quantity")
        conditions = {"buyable": is_buy, "givable": is_get, "either": is_buy & is_get}
        levels = lines.groupBy(_PRICE_LEVEL_KEYS).agg(
            *(
                total(when(cond, quantity)).alias(name)
                for name, cond in conditions.items()
            )
        )
        levels = materialize(
            scan(
                levels,
                ["order_id"],
                ["unit_price"],
                all_buyable=key_total("buyable"),
                buyable_so_far=running_sum("buyable"),
                given_before=running_sum("givable", inclusive=False),
            ).withColumn("bought_before", col("all_buyable") - col("buyable_so_far"))
        )
        prior_buy = col("bought_before")
        prior_get = col("given_before")
        shared_units = col("either")
        buy_ends_first = ceil_div(prior_buy + col("buyable"), self.x) <= ceil_div(
            prior_get + 1, self.y
        )
        get_ends_first = ceil_div(prior_get + col("givable"), self.y) < ceil_div(
            prior_buy + 1, self.x
        )
        contested = levels.filter(
            (shared_units > 0) & ~buy_ends_first & ~get_ends_first
        ).select(*_PRICE_LEVEL_KEYS, prior_buy, prior_get)

        sorted_lines = sort_array(
            collect_list(struct("line_id", quantity, is_buy, is_get))
        )
        final_counts = aggregate(
            sorted_lines,
            struct(prior_buy.alias("bought"), prior_get.alias("given")),
            self._after_line,
        )
        resolved = lines.join(
            prepare_skew_join_lookup(contested), _PRICE_LEVEL_KEYS
        ).groupBy(contested.columns)
        resolved = resolved.agg(
            (final_counts["given"] - prior_get).alias("won")
        ).select(*_PRICE_LEVEL_KEYS, "won")
        get_units = coalesce(
            "won", col("givable") - or_zero(when(buy_ends_first, shared_units))
        )
        buy_units = col("buyable") + col("givable") - shared_units - get_units
        return levels.join(resolved, _PRICE_LEVEL_KEYS, "left").select(
            *_PRICE_LEVEL_KEYS, buy_units.alias("bought"), get_units.alias("given")
        )

    def _after_line(self, acc: Column, line: Column) -> Column:
        """Add a line's units to the running buy and get counts, splitting shared units by position in the round."""
        total_units = acc["bought"] + acc["given"] + line["quantity"]
        round_size = self.x + self.y
        buy_shortfall = (
            floor_div(total_units, round_size) * self.x
            + least(total_units % round_size, lit(self.x))
            - acc["bought"]
        )
        buy_share = least(greatest(buy_shortfall, lit(0)), line["quantity"])
        buy_units = acc["bought"] + when(~line["buys"], 0).when(
            ~line["gets"], line["quantity"]
        ).otherwise(buy_share)
        return struct(
            buy_units.alias("bought"), (total_units - buy_units).alias("given")
        )


Offer = TieredDiscount | HighestPricedItemDiscount | BuyXGetY

# The shop's always-on offers.
DEFAULT_OFFERS: Mapping[str, Offer] = {
    "spend_tier": TieredDiscount("goods", {1_000_000: 5, 5_000_000: 10}),
    "quantity_tier": TieredDiscount("units", {10: 5, 50: 10}),
    "dearest_item": HighestPricedItemDiscount(20),
    "buy_x_get_y": BuyXGetY(
        2,
        ProductFilter(["electronics", "fashion"]),
        1,
        ProductFilter(["fashion", "books"]),
    ),
}


def compute_offer_discounts(lines: DataFrame, offers: Mapping[str, Offer]) -> DataFrame:
    """Evaluate each offer independently and return positive discounts per order. ``lines`` requires ``product_type``."""
    paid_lines = lines.filter((col("quantity") > 0) & (col("unit_price") > 0))
    paid_lines = materialize(
        paid_lines.select(
            *_PRICE_LEVEL_KEYS, "line_id", "quantity", "product_id", "product_type"
        )
    )
    discounts = union_all(
        offer.price(paid_lines).withColumn("offer", lit(name))
        for name, offer in offers.items()
    )
    return discounts.filter(col("discount") > 0).select(
        "order_id", "offer", "units", "discount"
    )
