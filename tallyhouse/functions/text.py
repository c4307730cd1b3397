"""Unicode-aware text normalization and tokenization."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    substring,
    transform,
    trim,
    when,
)

from tallyhouse.functions.columns import as_column

WORD_CHARACTER = r"[\p{L}\p{N}]"


def normalize_unicode(text: Column | str, form: str) -> Column:
    """Apply Unicode normalization with a UDF, since Spark has no built-in function for it.

    ASCII text is already normalized and stays in the JVM. Other values are normalized once per distinct value in a batch.
    """

    # Defined locally so the UDF is pickled by value and executors do not need this package installed.
    @arrow_udf("string")
    def unicode_form(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        normalized = [
            unicodedata.normalize(form, value)
            for value in encoded.dictionary.to_pylist()
        ]
        return pa.array(normalized, pa.string()).take(encoded.indices)

    text = as_column(text)
    return coalesce(unicode_form(when(octet_length(text) > length(text), text)), text)


def strip_accents(text: Column) -> Column:
    """Remove combining marks from lowercase text and replace the Vietnamese đ with d."""
    return replace(
        regexp_replace(normalize_unicode(text, "NFD"), r"\p{M}+", ""),
        lit("đ"),
        lit("d"),
    )


def collapse_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def words(text: Column | str) -> Column:
    """Split text into alphanumeric tokens, preserving their order."""
    return regexp_extract_all(text, lit(f"{WORD_CHARACTER}+"), 0)


def search_words(text: Column | str) -> Column:
    """Tokenize text into lowercase, unaccented words for search matching."""
    return words(strip_accents(lower(text)))


def typed_phrase(text: Column | str) -> Column:
    """Normalize a search query for reporting: apply NFC, lowercase and collapse whitespace, preserving accents."""
    return collapse_whitespace(lower(normalize_unicode(text, "NFC")))


def has_word(text: Column, keywords: tuple[str, ...]) -> Column:
    """Check whether the text contains any of the keywords as a whole word."""
    pattern = "|".join(rf"\Q{word}\E" for word in keywords)
    return text.rlike(f"(?<!{WORD_CHARACTER})(?:{pattern})(?!{WORD_CHARACTER})")


def inclusive_range(first: Column | int, last: Column | int) -> Column:
    """Return the integers from ``first`` through ``last``. An empty range yields null rather than a descending array."""
    first, last = lit(first), lit(last)
    return when(first <= last, sequence(first, last))


def prefixes(text: Column, shortest: int, longest: int) -> Column:
    """Return all prefixes of length ``shortest`` through ``longest``, or null if the text is too short."""
    return transform(
        inclusive_range(shortest, length(left(text, lit(longest)))),
        lambda size: left(text, size),
    )


def ngrams(text: Column, size: int) -> Column:
    """Return all overlapping character n-grams of length ``size``, or null if the text is too short."""
    return transform(
        inclusive_range(1, length(text) - size + 1),
        lambda start: substring(text, start, size),
    )


def safe_partition_name(label: Column | str) -> Column:
    """Sanitize a label into a filesystem-safe partition name. Keep the original label in a separate column."""
    return substring(regexp_replace(label, "[^A-Za-z0-9.-]+", "_"), 1, 100)
