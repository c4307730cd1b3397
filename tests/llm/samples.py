"""Small corpora for the tests. All texts, names and addresses here are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

SYLLABLES = {
    "north": "ka ri lo ten vu ha sij mok".split(),
    "south": "ção be ri que da ña ol es".split(),
    "east": "да ко ри на сту ло ве жи".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "123 456 !!! ...",
    "it's  they'LL we'd 'tis ''s don't\n\n  indented\t\ttabs   \n",
    "naïve café\u00a0 wide\u2003 \u3000 spaces\u0085 \u1680 \u205f x\u2028 y\x1c z",
    "汉字没有空格。🙂🙂 e\u0301 \x00 nul \ufeff \U0010ffff",
    "before<|endoftext|>after  <|endoftext|> <s> </s> <unk>",
]

# Column names that the operators use internally.
INTERNAL_COLUMNS = (
    "carried id key host path rule group groups point size shard slot digest ids word words kept score label row "
    "document vector position n_tokens n_words matches component_id partition rank range a.b"
).split()


def generate_text(seed: object, n_words: int = 120, lang: str = "north") -> str:
    """Generate sentences of synthetic words, a few sentences per line."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def documents(rows: Iterable[str | None | dict]) -> DataFrame:
    """Build a documents DataFrame from texts or partial rows. ``doc_id`` defaults to the zero-based row index."""
    partial_rows = (row if isinstance(row, dict) else {"text": row} for row in rows)
    filled_rows = [{"doc_id": doc_id, **row} for doc_id, row in enumerate(partial_rows)]
    return (
        SparkSession.active()
        .createDataFrame(pa.Table.from_pylist(filled_rows, DOCUMENT_SCHEMA))
        .coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit("clutter") for name in INTERNAL_COLUMNS})


def make_edge_case_rows(long_text: str) -> list[dict]:
    """Build rows covering edge-case texts, a very long text, the same text under two ids, a duplicate row and a null id."""
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(
            [*EDGE_CASE_TEXTS, long_text, *[generate_text(1)] * 2]
        )
    ]
    return [*rows, rows[-1], {"doc_id": None, "text": generate_text(2)}]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def canonicalize_rows(rows: Iterable) -> list[str]:
    """Convert rows to sorted strings for null-safe, order-independent comparison."""
    return sorted(repr(tuple(row)) for row in rows)
