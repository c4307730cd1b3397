"""Text statistics as column expressions that require no shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import let

REPEAT_WINDOW = 5
_SPACE = r"\x20\x09-\x0D"
_SYMBOL = "[#*$%&|<>]"


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Words are delimited by ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated 5-gram, including its first occurrence.
    - ``n_capitals``: uppercase letters.
    - ``n_non_letters``: characters in words that are neither letters nor combining marks.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))

    def build_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": when(
                size(words) > REPEAT_WINDOW,
                let(_window_hashes(words), _count_repeated_words),
            ).otherwise(0),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(rf"[^a-z{_SPACE}\p{{L}}\p{{M}}]")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(array_remove(split(text, f"[{_SPACE}]"), ""), build_counts)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _window_hashes(words: Column) -> Column:
    """Return a 64-bit hash of each sliding window of ``REPEAT_WINDOW`` words."""
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    return transform(
        starts,
        lambda start: xxhash64(
            *(words[start + offset] for offset in range(REPEAT_WINDOW))
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows. Sorting makes duplicate windows adjacent in O(n log n) time."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed_windows = transform(
        windows,
        lambda window, start: struct(window.alias("hash"), start.alias("start")),
    )
    return when(
        _count_duplicates(windows) > 0,
        let(
            let(sort_array(indexed_windows), find_duplicate_starts), count_covered_words
        ),
    ).otherwise(0)
