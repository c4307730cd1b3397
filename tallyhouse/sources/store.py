"""File-based output tables that are safe to read during writes and safe to rerun after a failure.

Each write goes to a new directory, ``<table>/commit=<number>-<suffix>``, and is committed once the transaction log
entry ``<table>/_log/<number>.json`` lists it. Writes are therefore atomic, and a job may read the table it is
overwriting. Nothing is ever deleted: ``Table.obsolete_folders`` lists the directories eligible for cleanup. Each table
supports only one writer at a time.
"""

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import null_as_false
from tallyhouse.plans.frames import broadcast_if_small, is_small, materialize
from tallyhouse.plans.merging import hash_columns, merge_source_changes
from tallyhouse.plans.ranking import latest_per_key
from tallyhouse.session import new_shared_path, get_shuffle_partitions
from tallyhouse.sources.files import Files

REPORT_FILE_ROWS = 1_000_000

_FULL = "full"
_APPEND = "append"
_PARTITIONS = "partitions"
_MERGE = "merge"
_MAX_RETAINED_TOKENS = 100
_MAX_IN_LIST_VALUES = 200
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        **_PRESERVE_WHITESPACE_OPTIONS,
    }
}


def make_idempotency_token(*components: object) -> str:
    """Return a token identifying one logical write. Tables skip writes with a recently used token, such as retries."""
    return hashlib.sha256(repr(components).encode()).hexdigest()[:24]


class _Part(NamedTuple):
    """A commit directory, the number of writes compacted into it, and its active partitions (None means all)."""

    name: str
    writes: int = 1
    partitions: Sequence[str] | None = None


class _Version(NamedTuple):
    number: int = 0
    parts: Sequence[_Part] = ()
    tokens: Sequence[tuple[str, str]] = ()
    schema: dict | None = None
    layout: dict | None = None


class Table:
    """A table that supports full overwrites, partition overwrites and appends.

    ``bulk`` is for partitioned tables as large as their source: it repartitions them in a single pass over the data.
    ``clustered`` skips the shuffle when the input is already grouped by partition and evenly distributed. It describes
    the writer rather than the table, so ``Store.open`` does not restore it.

    Appends use tiered compaction: every ``merge_every`` directories of the same tier are compacted into one, so the
    directory count and write amplification grow logarithmically with the number of appends. Compacted rows are sorted
    by ``lookup_by`` to enable data skipping in ``read_matching``. ``withdrawn_in`` names a sibling table of tombstones;
    rows that match a tombstone are excluded on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
        bulk: bool = False,
        merge_every: int = 8,
        lookup_by: str | None = None,
        withdrawn_in: str | None = None,
        clustered: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.sort_by = sort_by
        self.file_format = file_format
        self.bulk = bulk
        self.merge_every = merge_every
        self.lookup_by = lookup_by
        self.withdrawn_in = withdrawn_in
        self.clustered = clustered
        self._files = Files(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._files.exists(self._log_entry(1))

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._current(self._read_parts())

    def read_or(self, default: DataFrame | None) -> DataFrame | None:
        """Read the table, or return ``default`` if it does not exist yet."""
        return self.read() if self.exists() else default

    def read_written(self, token: str) -> DataFrame:
        """Read the rows added by the recent write with this idempotency token."""
        return self._read_parts([_Part(dict(self._version().tokens)[token])]).drop(
            "commit"
        )

    def read_matching(
        self, lookup_df: DataFrame, where: Column | None = None
    ) -> DataFrame:
        """Read the rows that match ``lookup_df`` using a null-safe semi join on all its columns.

        A small lookup is broadcast to avoid shuffling the table. ``where`` is an extra predicate for file skipping.
        """
        keys_df = materialize(lookup_df.distinct())
        df = self._read_parts() if where is None else self._read_parts().filter(where)
        if self.lookup_by in lookup_df.columns:
            df = df.filter(_build_pushdown_filter(keys_df, self.lookup_by))
        join_key = struct(*lookup_df.columns)
        keys_df = broadcast_if_small(keys_df.select(join_key.alias("_wanted")))
        return self._current(df.join(keys_df, join_key == col("_wanted"), "left_semi"))

    def replace(self, df: DataFrame, token: str = "") -> None:
        """Overwrite the table by committing ``df`` as a new version."""
        self._write(df, _FULL, token)

    def replace_where(self, df: DataFrame, condition: Column) -> None:
        """Rewrite the table, replacing rows that match ``condition`` with ``df``. Intended for small report tables."""
        self.replace(
            self.read().filter(~null_as_false(condition)).unionByName(df)
            if self.exists()
            else df
        )

    def replace_partitions(self, df: DataFrame, emptied: Iterable[object] = ()) -> None:
        """Overwrite the top-level partitions present in ``df`` and clear any others listed in ``emptied``."""
        self._write(df, _PARTITIONS, "", emptied)

    def append(self, df: DataFrame, token: str = "") -> None:
        """Append the rows, first compacting earlier appends if needed."""
        while token not in dict((version := self._version()).tokens):
            recent_parts = version.parts[-self.merge_every :]
            if (
                len(recent_parts) < self.merge_every
                or recent_parts[0].writes != recent_parts[-1].writes
            ):
                self._write(df, _APPEND, token)
                return
            self._write(self._merged(self._read_parts(recent_parts)), _MERGE, "")

    def append_new(self, df: DataFrame, keys: Sequence[str], token: str = "") -> None:
        """Append only the rows whose keys are not already in the table."""
        if self.exists():
            existing_df = (
                self.read_matching(df.select(*keys)) if self.lookup_by else self.read()
            )
            df = df.join(existing_df, list(keys), "left_anti").select(df.columns)
        self.append(df, token)

    def current_folders(self) -> list[str]:
        """List the data directories of the current snapshot, for non-Spark readers."""
        return self._folders(self._version().parts)

    def obsolete_folders(self) -> list[str]:
        """List the directories of superseded commits and partitions and of aborted writes, oldest first.

        They can be deleted in that order once all readers using them have finished.
        """
        version, obsolete_parts = self._version(), []
        active_partitions = {part.name: part.partitions for part in version.parts}
        for name in sorted(self._files.names(self.path, "commit=")):
            if name not in active_partitions and name < self._commit_prefix(
                version.number + 1
            ):
                obsolete_parts.append(_Part(name))
            elif active_partitions.get(name):
                obsolete_parts.append(
                    _Part(
                        name,
                        partitions=sorted(
                            {*self._partition_names(name)} - {*active_partitions[name]}
                        ),
                    )
                )
        return self._folders(obsolete_parts)

    def written_layout(self) -> dict:
        """Return the layout options recorded by the latest commit."""
        return self._version(required=True).layout

    def _layout(self) -> dict:
        names = (
            "partition_by",
            "sort_by",
            "file_format",
            "bulk",
            "merge_every",
            "lookup_by",
            "withdrawn_in",
        )
        return {name: getattr(self, name) for name in names}

    def _log_entry(self, number: int) -> str:
        return f"{self.path}/_log/{number:09d}.json"

    @staticmethod
    def _commit_prefix(number: int) -> str:
        return f"commit={number:09d}-"

    def _version(self, required: bool = False) -> _Version:
        """Load the latest log entry. Entries are numbered consecutively, so exponential search avoids listing them."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._log_entry(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            if required:
                raise FileNotFoundError(f"No completed write under {self.path}")
            return _Version()
        latest_number = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        version = _Version(
            **json.loads(self._files.read_text(self._log_entry(latest_number)))
        )
        return version._replace(parts=[_Part(*part) for part in version.parts])

    def _partition_names(self, commit: str) -> list[str]:
        return self._files.names(f"{self.path}/{commit}", f"{self.partition_by[0]}=")

    def _folders(self, parts: Iterable[_Part]) -> list[str]:
        return [
            f"{self.path}/{part.name}/{partition}".removesuffix("/")
            for part in parts
            for partition in ([""] if part.partitions is None else part.partitions)
        ]

    def _read_parts(self, parts: Sequence[_Part] = ()) -> DataFrame:
        """Read the given parts (all by default) with a ``commit`` column that sorts in commit order."""
        version = self._version(required=True)
        schema = StructType.fromJson(version.schema).add("commit", "string")
        options = {"basePath": self.path, **_FORMAT_OPTIONS.get(self.file_format, {})}
        df = self.spark.read.load(
            self._folders(parts or version.parts), self.file_format, schema, **options
        )
        return df.select(schema.names)

    def _merged(self, df: DataFrame) -> DataFrame:
        return df.drop("commit")

    def _current(self, df: DataFrame) -> DataFrame:
        df = self._merged(df)
        tombstone_table = self.withdrawn_in and Table(
            self.spark, f"{self.path.rpartition('/')[0]}/{self.withdrawn_in}"
        )
        if not tombstone_table or not tombstone_table.exists():
            return df
        tombstones_df = tombstone_table.read()
        return df.join(tombstones_df, tombstones_df.columns, "left_anti").select(
            df.columns
        )

    def _write(
        self, df: DataFrame, mode: str, token: str, emptied: Iterable[object] = ()
    ) -> None:
        base_version = self._version()
        if token in dict(base_version.tokens):
            return
        new_part = _Part(
            self._commit_prefix(base_version.number + 1) + uuid.uuid4().hex[:8]
        )
        writer = (
            self._laid_out_for_lookups(df) if mode == _MERGE else self._laid_out(df)
        ).write
        writer.options(**_FORMAT_OPTIONS.get(self.file_format, {}))
        writer.save(
            f"{self.path}/{new_part.name}",
            self.file_format,
            partitionBy=list(self.partition_by),
        )

        retained_parts = base_version.parts if mode == _APPEND else []
        if mode == _MERGE:
            retained_parts = base_version.parts[: -self.merge_every]
            new_part = new_part._replace(
                writes=self.merge_every * base_version.parts[-1].writes
            )
        elif mode == _PARTITIONS:
            replaced = {
                *self._partition_names(new_part.name),
                *(f"{self.partition_by[0]}={value}" for value in emptied),
            }
            for part in base_version.parts:
                if (
                    remaining := {
                        *(part.partitions or self._partition_names(part.name))
                    }
                    - replaced
                ):
                    retained_parts.append(part._replace(partitions=sorted(remaining)))
        tokens = (
            [*base_version.tokens, (token, new_part.name)][-_MAX_RETAINED_TOKENS:]
            if token
            else base_version.tokens
        )
        new_version = _Version(
            base_version.number + 1,
            [*retained_parts, new_part],
            tokens,
            df.schema.jsonValue(),
            self._layout(),
        )
        self._files.write_text(
            self._log_entry(new_version.number), json.dumps(new_version._asdict())
        )

    def _laid_out_for_lookups(self, df: DataFrame) -> DataFrame:
        if not self.lookup_by:
            return df.hint("rebalance", *self.partition_by)
        sort_cols = [*self.partition_by, self.lookup_by]
        return df.repartitionByRange(*sort_cols, _row_hash(df)).sortWithinPartitions(
            *sort_cols
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Repartition and sort so each table partition gets few files and large ones are written in parallel."""
        sort_cols = [*self.partition_by, *self.sort_by]
        num_partitions = get_shuffle_partitions(self.spark)
        if not sort_cols:
            return df
        if self.clustered:
            return df.sortWithinPartitions(*sort_cols)
        if self.bulk:
            return df.hint("rebalance", *self.partition_by).sortWithinPartitions(
                *sort_cols
            )
        if self.file_format == "parquet" or not self.partition_by:
            return df.repartitionByRange(
                num_partitions, *sort_cols, _row_hash(df)
            ).sortWithinPartitions(*sort_cols)
        # Users open these reports directly, so write one file per partition unless it is too large for a spreadsheet.
        counts_df = df.groupBy(struct(*self.partition_by).alias("_partition")).agg(
            count("*").alias("_rows")
        )
        with_counts_df = df.join(
            broadcast_if_small(counts_df),
            struct(*self.partition_by) == col("_partition"),
        )
        salt = pmod(_row_hash(df), ceil(col("_rows") / REPORT_FILE_ROWS))
        return (
            with_counts_df.repartition(num_partitions, *self.partition_by, salt)
            .select(df.columns)
            .sortWithinPartitions(*sort_cols)
        )


class KeyedTable(Table):
    """A merge-on-read table with one current row per non-null key, updated by upserting only the changed rows.

    Reads keep the row with the highest ``version`` columns for each key, breaking ties by latest commit. Columns passed
    to ``read_matching`` must therefore be immutable per key, and once a key satisfies the ``where`` predicate, all its
    later versions must too.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        version: Sequence[str] = (),
        **layout,
    ):
        super().__init__(spark, path, **layout)
        self.keys = keys
        self.version = version

    def read(self) -> DataFrame:
        """Read the latest row for each key. If few keys have changed, the unchanged rows are not shuffled."""
        parts = self._version(required=True).parts
        df = self._read_parts(parts)
        keys = list(self.keys)
        if len(parts) == 1:
            return df.drop("commit")
        changed_keys_df = self._read_parts(parts[1:]).select(keys)
        if not is_small(changed_keys_df):
            return self._merged(df)
        unchanged_df = (
            df.join(broadcast(changed_keys_df), keys, "left_anti")
            .select(df.columns)
            .drop("commit")
        )
        return unchanged_df.unionByName(
            self._merged(df.join(broadcast(changed_keys_df), keys, "left_semi"))
        )

    def read_changes(self) -> DataFrame:
        """Read the current rows plus older versions not yet removed by compaction. Requires no shuffle."""
        return self._read_parts().drop("commit")

    def upsert(self, df: DataFrame, token: str = "") -> None:
        """Insert or replace rows. ``df`` must contain at most one row per key."""
        self.append(df, token)

    def _layout(self) -> dict:
        return super()._layout() | {"keys": self.keys, "version": self.version}

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Skip repartitioning, since the input is evenly distributed by key and spans few table partitions."""
        return df

    def _merged(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, [*self.version, "commit"]).drop("commit")


class Store:
    """A job's output folder. Without a path it is a new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or new_shared_path(spark)

    def open(self, name: str) -> Table:
        """Open an existing table with the layout and keys it was written with."""
        layout = self.table(name).written_layout()
        return (
            self.keyed_table(name, **layout)
            if "keys" in layout
            else self.table(name, **layout)
        )

    def table(self, name: str, **layout) -> Table:
        """Return the named table, passing ``layout`` to ``Table``."""
        return Table(self.spark, f"{self.path}/{name}", **layout)

    def keyed_table(self, name: str, keys: Sequence[str], **layout) -> KeyedTable:
        """Return the named keyed table, passing ``layout`` to ``KeyedTable``."""
        return KeyedTable(self.spark, f"{self.path}/{name}", keys, **layout)

    def working_copy(self, name: str, source_df: DataFrame, key: str) -> DataFrame:
        """Sync and return the stored copy of a source table (see ``merge_source_changes``).

        Returns the source itself if no copy exists yet. ``<name>_source_hashes`` stores the source hashes for change
        detection. It is written last, so a retry after a failure reapplies the same changes.
        """
        copy_table = self.table(name)
        hash_table = self.table(f"{name}_source_hashes")
        if copy_table.exists():
            copy_table.replace(
                merge_source_changes(
                    copy_table.read(), source_df, hash_table.read(), key
                )
            )
        hash_table.replace(hash_columns(source_df, key))
        return copy_table.read_or(source_df)

    def publish(self, name: str, df: DataFrame, **layout) -> DataFrame:
        """Overwrite a table and read it back, so downstream steps do not recompute it."""
        table = self.table(name, **layout)
        table.replace(df)
        return table.read()


def _row_hash(df: DataFrame) -> Column:
    return xxhash64(*(name for name, dtype in df.dtypes if "map<" not in dtype))


def _build_pushdown_filter(df: DataFrame, col_name: str) -> Column:
    """Build a predicate that covers every value of the column and can be pushed down to file statistics."""
    column = col(col_name)
    values = (
        df.select(col_name)
        .dropna()
        .distinct()
        .limit(_MAX_IN_LIST_VALUES + 1)
        .toArrow()[col_name]
        .to_pylist()
    )
    if len(values) <= _MAX_IN_LIST_VALUES:
        return column.isin(values) | column.isNull()
    bounds = df.agg(F.min(col_name), F.max(col_name)).toArrow()
    return column.between(*(bound[0].as_py() for bound in bounds)) | column.isNull()
