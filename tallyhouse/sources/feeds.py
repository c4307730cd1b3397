"""Parse external CSV feeds and marketplace reports from the landing table.

Parsers retain malformed records and set a ``well_formed`` flag, so that jobs can quarantine them.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    substring,
    timestamp_seconds,
    trim,
    when,
)

from tallyhouse.functions.columns import all_of
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, exact
from tallyhouse.functions.parsing import (
    instant,
    json_integer,
    json_string,
    parse_json_strict,
    member,
    plain_amount,
    plain_date,
)
from tallyhouse.plans.frames import (
    materialize,
    repartition_scan,
    with_columns_evaluated_once,
)
from tallyhouse.sources.store import Store

# Matches one CSV field and its trailing comma: either quoted, with "" as an escaped quote, or unquoted, with no
# commas and no leading quote.
_CSV_FIELD_PATTERN = r'( *+"(?:[^"]++|"")*+" *+|(?! *")[^,]*+),'

# Range of epoch seconds covering the years 1 to 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def text(field: Column) -> Column:
    """Return a string field unchanged."""
    return field


@dataclass(frozen=True)
class CsvFeed:
    """The schema of a CSV feed: each field's name and parser, and which fields are optional."""

    name: str
    fields: Mapping[str, Callable[[Column], Column]]
    optional: tuple[str, ...] = ()

    @property
    def header(self) -> str:
        """The header line, which producers repeat between data rows."""
        return ",".join(self.fields)


MARKET_B = CsvFeed(
    "market_b",
    {
        "ref": text,
        "created": instant,
        "state": text,
        "currency": text,
        "amount": plain_amount,
    },
)
SETTLEMENT = CsvFeed(
    "settlement",
    {"txn_id": text, "gateway": text, "settled_on": plain_date, "amount": plain_amount},
)
PAYOUT = CsvFeed(
    "payout",
    {
        "transfer_ref": text,
        "seller_code": text,
        "week_start": plain_date,
        "amount": plain_amount,
    },
)
CATALOG = CsvFeed(
    "catalog",
    {"sku": text, "name": text, "brand": text, "amount": plain_amount},
    ("name", "brand"),
)
INDEX_DUMP = CsvFeed("index_dump", {"sku": text, "amount": plain_amount})


def get_feed_records(landing_df: DataFrame, feed: str) -> DataFrame:
    """Return one feed's raw records from the landing table."""
    return landing_df.filter(col("feed") == feed).select("record_id", "feed", "body")


def parse_csv(landing_df: DataFrame, feed: CsvFeed) -> DataFrame:
    """Parse a feed's CSV lines into one typed column per field, skipping headers.

    ``splits`` indicates whether the line has the expected number of fields. Empty and unparseable fields are null.
    """
    line = concat("body", lit(","))
    has_all_fields = line.rlike(rf"\A(?:{_CSV_FIELD_PATTERN}){{{len(feed.fields)}}}\z")
    lines_df = repartition_scan(
        get_feed_records(landing_df, feed.name).filter(
            ~col("body").eqNullSafe(feed.header)
        ),
        "record_id",
    )
    tokenized_df = with_columns_evaluated_once(
        lines_df,
        _fields=when(
            has_all_fields, regexp_extract_all(line, lit(_CSV_FIELD_PATTERN), 1)
        ),
    )
    parsed_columns = {
        name: parser(_unquote(get("_fields", index)))
        for index, (name, parser) in enumerate(feed.fields.items())
    }
    not_null_checks = (
        col(name).isNotNull() for name in feed.fields if name not in feed.optional
    )
    flags = {
        "splits": col("_fields").isNotNull(),
        "well_formed": all_of(not_null_checks),
    }
    return (
        with_columns_evaluated_once(tokenized_df, **parsed_columns)
        .withColumns(flags)
        .drop("_fields")
    )


def _unquote(field: Column) -> Column:
    field = trim(field)
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), trim(unquoted)).otherwise(field), lit(""))


def parse_market_a(landing_df: DataFrame) -> DataFrame:
    """Parse marketplace A's JSON order reports into the same columns as marketplace B's CSV feed."""
    reports_df = with_columns_evaluated_once(
        repartition_scan(get_feed_records(landing_df, "market_a"), "record_id"),
        _report=parse_json_strict(col("body")),
    )
    report = col("_report")
    epoch_seconds = json_integer(member(report, "created"))
    parsed_columns = {
        "ref": json_string(member(report, "ref")),
        "created": when(
            epoch_seconds.between(*_EPOCH_SECONDS_RANGE),
            timestamp_seconds(epoch_seconds),
        ),
        "state": json_string(member(report, "state")),
        "currency": json_string(member(report, "total.currency")),
        "amount": (json_integer(member(report, "total.cents")) * exact("0.01")).cast(
            MONEY_TOTAL_TYPE
        ),
    }
    well_formed = all_of(col(name).isNotNull() for name in parsed_columns)
    return (
        with_columns_evaluated_once(reports_df, **parsed_columns)
        .withColumn("well_formed", well_formed)
        .drop("_report")
    )


def quarantine_malformed_records(parsed_df: DataFrame, store: Store) -> DataFrame:
    """Append malformed records to the store's ``ill_formed_records`` table and return the well-formed ones.

    The input is materialized so that parsing runs only once.
    """
    parsed_df = materialize(parsed_df)
    malformed_df = parsed_df.filter(~col("well_formed")).select(
        "record_id", "feed", "body"
    )
    store.table("ill_formed_records").append_new(malformed_df, ["record_id"])
    return parsed_df.filter("well_formed")
