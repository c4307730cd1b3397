"""URL allowlists and blocklists, applied with a sort-merge range join.

Reversing the host labels turns a rule into a key prefix, so the URLs it matches form an interval of keys. Any two
intervals are either nested or disjoint. A single sorted sweep over interval endpoints and URL keys therefore finds
each URL's innermost enclosing rule at the top of a stack. Neither side is broadcast, so rule lists can be arbitrarily
large, and the sweep is split into equal-sized ranges, so it tolerates heavily skewed hosts.
"""

import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    translate,
)

from tallyhouse.llm.frames import carried, sanitize_text, unpack_carried_columns
from tallyhouse.plans.frames import prepare_skew_join_lookup, materialize, union_all
from tallyhouse.plans.ordered import last_non_null, running_sum, scan, scan_in_ranges

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_USER_PORT_OR_TRAILING_DOT = r"^.*@|\.?(:\d*)?\z"
# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``apply_url_rules`` from a short list of (action, host, path) tuples."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1, numPartitions=1).select(
        inline(
            rule_array.cast("array<struct<action: string, host: string, path: string>>")
        )
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    carry: Sequence[str] = ("page_id",),
    default: str = ALLOW,
    bare_hosts: bool = False,
) -> DataFrame:
    """Return each row's URL ``host`` and ``path``, its best matching ``rule`` (if any) and the resulting ``verdict``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased; ``bare_hosts`` also
    strips user info, the port and a trailing dot. The path extends from there to ``?`` or ``#``. ``rules`` has the
    columns ``action``, ``host`` and ``path``. A rule matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest rule takes precedence, with ties broken by the longer host and then in favour of ``block``.
    If no rule matches, the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. A rule with a null path matches every path; rules
    with no host or with an action other than allow or block are ignored. Returns one row per row of ``pages``,
    including duplicates and regardless of URL length. Either input may be empty.
    """
    host = _lower_ascii(regexp_extract(sanitize_text(url_col), _HOST_AND_PATH, 1))
    parsed_urls = pages.select(
        carried(carry),
        (
            regexp_replace(host, _USER_PORT_OR_TRAILING_DOT, "") if bare_hosts else host
        ).alias("host"),
        regexp_extract(sanitize_text(url_col), _HOST_AND_PATH, 2).alias("path"),
    )
    intervals = materialize(_rule_intervals(rules))
    events = union_all(
        [_stack_changes(intervals), _lookup_keys(parsed_urls, intervals)]
    )
    # Only URL lookup rows have a host and nulls sort first, so a rule's interval opens before a URL with the same key.
    scanned_events = scan_in_ranges(
        events, [], ["key", "host"], active=last_non_null("stack")
    )
    best_matches = (
        scanned_events.filter(col("host").isNotNull() & col("active.top").isNotNull())
        .groupBy("host", "path")
        .agg(F.max("active.top").alias("winner"))
    )
    classified_urls = parsed_urls.join(
        prepare_skew_join_lookup(best_matches), ["host", "path"], "left"
    ).withColumns(
        {"rule": col("winner.name"), "verdict": coalesce("winner.action", lit(default))}
    )
    return unpack_carried_columns(classified_urls, "host", "path", "rule", "verdict")


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_labels() -> Column:
    return reverse(split("host", r"\."))


def _url_key(labels: Column) -> Column:
    """Build a key like ``org.example?/en/1``. Hosts never contain ``?``, so it prevents matching a longer host."""
    return concat(array_join(labels, "."), lit("?"), "path").cast("binary")


def _rule_intervals(rules: DataFrame) -> DataFrame:
    """Return one row per distinct rule. Greater ``rule`` struct values take precedence."""
    name = concat("host", "path")
    precedence = (length(name).alias("length"), length("host").alias("host_length"))
    return (
        rules.select(
            "action",
            _lower_ascii(sanitize_text("host")).alias("host"),
            sanitize_text("path").alias("path"),
        )
        .filter(col("action").isin(ALLOW, BLOCK) & col("host").rlike(r"\A[^/?#]+\z"))
        .groupBy("host", "path")
        .agg(F.max("action").alias("action"))
        .select(
            _url_key(_reversed_labels()).alias("key"),
            size(_reversed_labels()).alias("labels"),
            struct(*precedence, "action", name.alias("name")).alias("rule"),
        )
    )


def _stack_changes(intervals: DataFrame) -> DataFrame:
    """Return the top of the rule stack after each interval start (push) and end (pop).

    The stack height is the running count of pushes minus pops. The top rule is the last one pushed at that height.
    """
    pushes = intervals.select("key", "rule", lit(1).alias("step"))
    pops = intervals.select(
        concat("key", lit(_UPPER_BOUND_SENTINEL)).alias("key"), lit(-1).alias("step")
    )
    heights = scan(union_all([pushes, pops]), [], ["key"], height=running_sum("step"))
    return scan(heights, ["height"], ["key"], top=last_non_null("rule")).select(
        "key", struct("top").alias("stack")
    )


def _lookup_keys(parsed_urls: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return lookup keys for each distinct (host, path): one per domain suffix whose label count occurs in a rule."""
    label_counts = lit(intervals.agg(collect_set("labels")).first()[0]).cast(
        "array<int>"
    )
    return (
        parsed_urls.select("host", "path")
        .distinct()
        .withColumn("labels", explode(label_counts))
        .filter(col("labels") <= size(_reversed_labels()))
        .select(
            "host",
            "path",
            _url_key(F.slice(_reversed_labels(), 1, col("labels"))).alias("key"),
        )
    )
