"""Fuzz the sample tables within the limits of their data contracts. All corruption here is synthetic test data."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.schemas import SCHEMAS

# In addition to each table's first column, which is its id column.
NON_NULLABLE_COLUMNS = {
    "storefront_events": "event_time event_type received_at",
    "service_events": "entity_key event_time received_at status topic",
    "landing_records": "feed received_at",
    "shop_orders": "buyer_currency created_at order_number status total_amount updated_at",
    "order_lines": "order_id product_id quantity sku total_price unit_price",
    "shoppers": "created_at email updated_at",
    "products": "created_at name sku updated_at",
    "prices": "base_price effective_from product_id",
    "inventory": "product_id quantity_available quantity_on_order quantity_reserved warehouse_id",
    "reviews": "created_at customer_id product_id rating",
    "tree_nodes": "kind name",
    "commerce_rules": "code effective_from priority rule_type",
    "embeddings": "",
    "content_pages": "created_at updated_at",
    "referrals": "created_at",
    "banner_events": "action event_time received_at",
}
HOT_KEY_COLUMNS = (
    "session_id cart_id customer_id product_id order_id line_id inventory_id warehouse_id seller_code entity_key "
    "trace_id ip_address legacy_key category_id contact_email"
).split()
EDGE_CASE_TEXTS = (
    "",
    " ",
    "  Đồng  HỒ x ",
    "été été",
    '"a a a"',
    "a@b@c",
    "1.02.3.4",
    "::ffff:a01:203",
    "x\n",
)
FREE_TEXT_COLUMNS = "search_text name description content ip_address email first_name phone ward".split()
EDGE_CASE_JSON_VALUES = (
    None,
    "",
    "7",
    7,
    -1,
    7.5,
    1.005,
    10**12 + 1,
    True,
    [],
    {},
    [{}],
    "2025-02-30T00:00:00Z",
    "d",
)
_TIME_STEP = timedelta(hours=6)


def write_fuzzed_tables(source_dir: Path, target_dir: Path, seed: int) -> None:
    """Write a fuzzed copy of every table."""
    rng = random.Random(seed)
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        id_column, *columns = table.column_names
        rows = list({row[id_column]: row for row in table.to_pylist()}.values())
        for column in columns:
            _fuzz_column(
                rows, column, column in NON_NULLABLE_COLUMNS[name].split(), rng
            )
        if id_column == "event_id":
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _fuzz_column(
    rows: list[dict], column: str, required: bool, rng: random.Random
) -> None:
    non_null_rows = [row for row in rows if row[column] is not None]
    hot_value = (
        min(row[column] for row in non_null_rows) if column in HOT_KEY_COLUMNS else None
    )
    for row in non_null_rows:
        if not required and rng.random() < 0.04:
            row[column] = None
        elif hot_value is not None and rng.random() < 0.3:
            row[column] = hot_value or "10.0.0.1"
        elif column == "body":
            row[column] = (
                _fuzz_body(row[column], rng) if rng.random() < 0.3 else row[column]
            )
        elif column != "rating":
            row[column] = _fuzz_value(row[column], column, rng)


def _fuzz_value(value: object, column: str, rng: random.Random) -> object:
    draw = rng.random()
    if isinstance(value, datetime) and draw < 0.4:
        return value + timedelta(
            seconds=-value.timestamp() % _TIME_STEP.total_seconds()
        )
    if isinstance(value, dict):
        return {
            key: None if rng.random() < 0.04 else _fuzz_value(entry, key, rng)
            for key, entry in value.items()
        }
    if isinstance(value, list) and value and draw < 0.1:
        return [_fuzz_value(entry, column, rng) for entry in value] + [None, value[0]]
    if isinstance(value, Decimal) and draw < 0.15:
        return rng.choice(
            [-value, Decimal(0), value + Decimal("0.5"), value + Decimal("0.37")]
        )
    if type(value) is int and draw < 0.05:
        return rng.choice([0, -value, value + 1])
    if isinstance(value, str) and draw < 0.05:
        return rng.choice(
            [value.upper(), *(EDGE_CASE_TEXTS if column in FREE_TEXT_COLUMNS else ())]
        )
    return value


def _fuzz_body(body: str, rng: random.Random) -> str:
    try:
        document = json.loads(body)
    except ValueError:
        document = None
    if isinstance(document, dict) and rng.random() < 0.85:
        json_object = rng.choice(_find_json_objects(document))
        json_object[rng.choice([*json_object, "extra"])] = rng.choice(
            EDGE_CASE_JSON_VALUES
        )
        return json.dumps(document)
    offset = rng.randrange(len(body) + 1)
    padded = [f"{body} ", f"{body},", f"{body} x", body.replace(",", " , ")]
    return rng.choice([body[:offset], *padded, body[:offset] + body[offset + 1 :]])


def _find_json_objects(value: object) -> list[dict]:
    children = (
        value.values()
        if isinstance(value, dict)
        else value if isinstance(value, list) else ()
    )
    return [
        *([value] if isinstance(value, dict) else []),
        *(obj for child in children for obj in _find_json_objects(child)),
    ]
