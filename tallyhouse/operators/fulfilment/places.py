"""Delivery coverage and address validation against the location hierarchy."""

from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    collect_list,
    cos,
    date_trunc,
    explode,
    floor,
    greatest,
    hour,
    least,
    length,
    levenshtein,
    lit,
    lower,
    radians,
    row_number,
    sin,
    struct,
    timestamp_micros,
    to_date,
    transform,
    unix_micros,
    when,
    zip_with,
)

from tallyhouse.functions.columns import all_of, all_not_null
from tallyhouse.functions.geo import EARTH_RADIUS_KM, distance_km, has_coordinates
from tallyhouse.functions.numbers import or_zero
from tallyhouse.functions.text import collapse_whitespace, strip_accents
from tallyhouse.functions.times import DAY, HOUR, MICROSECOND
from tallyhouse.plans.frames import (
    broadcast_if_small,
    is_small,
    with_columns_evaluated_once,
)

# Delivery estimate parameters. Orders placed at or after the cutoff are handled from the next day's opening time (UTC).
ROAD_FACTOR = 1.3
SPEED_KMH = 40
HANDLING_HOURS = 6
CUTOFF_HOUR = 10
OPENING_TIME = timedelta(hours=1)

ADDRESS_LEVELS = ("province", "district", "ward")
ADDRESS_CONFIDENCE_THRESHOLD = 0.8


def get_geocoded_warehouses(nodes: DataFrame) -> DataFrame:
    """Return the warehouses that have coordinates, with a ``site`` struct of latitude, longitude and cost ratio."""
    return nodes.filter(
        (col("kind") == "warehouse") & all_not_null("latitude", "longitude")
    ).select(
        col("node_id").alias("warehouse_id"),
        struct("latitude", "longitude", "cost_ratio").alias("site"),
    )


def compute_delivery_coverage(
    orders: DataFrame, nodes: DataFrame, radius_km: float = 300
) -> DataFrame:
    """Return the warehouses within the radius of each order, ranked by travel time, with an estimated delivery date.

    The spatial join uses a 3D grid with cells as wide as the radius, so an address is compared only with warehouses in
    the same or an adjacent cell. Unlike a latitude/longitude grid, this also works at the poles and the antimeridian.
    """
    site = col("site")
    address = col("ship_to")
    created_at = col("created_at")
    cell_offsets = explode(
        lit([list(offset) for offset in product((-1, 0, 1), repeat=3)])
    )
    warehouse_cells = get_geocoded_warehouses(nodes).withColumn("step", cell_offsets)
    warehouse_cells = warehouse_cells.withColumn(
        "cube",
        zip_with(
            _grid_cell(site, radius_km), "step", lambda coord, offset: coord + offset
        ),
    )

    next_day_opening = date_trunc("day", created_at) + (DAY + OPENING_TIME)
    start_time = when(hour(created_at) < CUTOFF_HOUR, created_at).otherwise(
        next_day_opening
    )
    arrival_time = timestamp_micros(
        unix_micros(start_time) + floor(col("total_hours") * (HOUR // MICROSECOND))
    )
    cost_order = site["cost_ratio"].asc_nulls_last()
    rank_window = Window.partitionBy("order_id").orderBy(
        "total_hours", cost_order, "warehouse_id"
    )
    return (
        orders.filter(has_coordinates(address))
        .withColumn("cube", _grid_cell(address, radius_km))
        .join(broadcast_if_small(warehouse_cells), "cube")
        .filter(distance_km(site, address) <= radius_km)
        .withColumn("road_km", ROAD_FACTOR * distance_km(site, address))
        .withColumn("total_hours", col("road_km") / SPEED_KMH + HANDLING_HOURS)
        .withColumns(
            {
                "delivery_date": to_date(arrival_time),
                "position": row_number().over(rank_window),
            }
        )
        .select(
            "order_id",
            "warehouse_id",
            "road_km",
            "total_hours",
            "delivery_date",
            "position",
        )
    )


def _grid_cell(location: Column, width_km: float) -> Column:
    latitude = radians(location["latitude"])
    longitude = radians(location["longitude"])
    unit_vector = (
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    )
    return array(
        *(floor(coord * (EARTH_RADIUS_KM / width_km)) for coord in unit_vector)
    )


def validate_addresses(orders: DataFrame, nodes: DataFrame) -> DataFrame:
    """Fuzzy-match each order's address to a ward by choosing the most similar name at each level of the hierarchy.

    ``confidence`` is the minimum similarity across the three levels. Each distinct address is matched once.
    """
    address = struct(
        "ship_to.country", *(f"ship_to.{level}" for level in ADDRESS_LEVELS)
    )
    order_addresses = orders.select("order_id", address.alias("address"))
    countries = nodes.filter(col("kind") == "country").groupBy(
        col("name").alias("country")
    )
    matches = (
        with_columns_evaluated_once(
            order_addresses.select("address").distinct(),
            **{level: _normalize_name(f"address.{level}") for level in ADDRESS_LEVELS},
        )
        .withColumn("country", col("address.country"))
        .filter(all_of(col(field) != "" for field in ("country", *ADDRESS_LEVELS)))
        .join(
            broadcast_if_small(countries.agg(F.min("node_id").alias("parent_id"))),
            "country",
        )
        .withColumn("confidence", lit(1.0))
    )
    should_broadcast = is_small(nodes)
    for level in ADDRESS_LEVELS:
        children = (
            nodes.filter(col("kind") == level)
            .groupBy("parent_id")
            .agg(
                collect_list(
                    struct("node_id", _normalize_name("name").alias("name"))
                ).alias("children")
            )
        )
        matches = _match_address_level(
            matches, broadcast(children) if should_broadcast else children, col(level)
        )
    confidence = or_zero("confidence")
    return order_addresses.join(matches, "address", "left").select(
        "order_id",
        col("parent_id").alias("ward_id"),
        confidence.alias("confidence"),
        (confidence > ADDRESS_CONFIDENCE_THRESHOLD).alias("is_valid"),
    )


def _match_address_level(
    matches: DataFrame, children: DataFrame, name: Column
) -> DataFrame:
    def normalized_edit_distance(child: Column) -> Column:
        max_length = greatest(length(name), length(child["name"]), lit(1))
        edit_distance = levenshtein(name, child["name"])
        return struct(
            (edit_distance / max_length).alias("distance"),
            child["node_id"].alias("node_id"),
        )

    best_matches = matches.join(children, "parent_id").withColumn(
        "best", array_min(transform("children", normalized_edit_distance))
    )
    return best_matches.withColumns(
        {
            "parent_id": col("best.node_id"),
            "confidence": least("confidence", 1 - col("best.distance")),
        }
    ).drop("children", "best")


def _normalize_name(name_col: str) -> Column:
    return collapse_whitespace(strip_accents(lower(name_col)))
