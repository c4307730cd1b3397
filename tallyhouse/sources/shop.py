"""Typed access to the shop's input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.session import configure_session
from tallyhouse.sources.schemas import SCHEMAS

# By default Spark skips files that are a week older than the newest one, such as a backfill moved into place.
_UNLIMITED_FILE_AGE = "365000d"


def read_table(
    spark: SparkSession,
    location: str,
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Load a table with a declared schema from files in any Spark format, or from a JDBC URL.

    JDBC reads must be partitioned (``partitionColumn``, ``lowerBound``, ``upperBound``, ``numPartitions``);
    otherwise a single task would read the entire table.
    """
    reader = spark.read.format(file_format).options(**options)
    if file_format != "jdbc":
        return reader.schema(schema).load(location)
    if "partitionColumn" not in options:
        raise ValueError(
            "A database table needs a partitionColumn to be read in parallel."
        )
    df = reader.option("url", location).load()
    return df.select(
        [col(field.name).cast(field.dataType) for field in StructType.fromDDL(schema)]
    )


def _table(name: str) -> property:
    return property(lambda shop: shop.read(name), doc=f"The table ``{name}``.")


class Shop:
    """Reader for the input tables under ``data_dir``, each a Parquet file or directory named ``<name>.parquet``."""

    storefront = _table("storefront_events")
    service = _table("service_events")
    landing = _table("landing_records")
    orders = _table("shop_orders")
    lines = _table("order_lines")
    shoppers = _table("shoppers")
    products = _table("products")
    prices = _table("prices")
    inventory = _table("inventory")
    reviews = _table("reviews")
    nodes = _table("tree_nodes")
    rules = _table("commerce_rules")
    embeddings = _table("embeddings")
    content = _table("content_pages")
    referrals = _table("referrals")
    banners = _table("banner_events")

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure_session(spark)
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return read_table(self.spark, f"{self.data_dir}/{name}.parquet", SCHEMAS[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that picks up new files regardless of their modification time."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob so the path can match either a single file or a directory.
        return reader.parquet(f"{self.data_dir}/{{{name}.parquet}}")
