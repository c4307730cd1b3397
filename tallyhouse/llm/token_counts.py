"""Cached token counting, so that each distinct text is tokenized only once across rows and runs."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, sha2, unhex

from tallyhouse.llm.frames import (
    Batches,
    carried,
    map_batches,
    sanitize_text,
    unpack_carried_columns,
)
from tallyhouse.llm.screening import screen
from tallyhouse.plans.frames import prepare_skew_join_lookup, materialize
from tallyhouse.sources.files import Files


@dataclass(frozen=True)
class TokenizerFile:
    """A serialized tokenizer: either JSON for the ``tokenizers`` library or a SentencePiece model."""

    content: bytes
    is_json: bool

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read a ``.json`` or ``.model`` file on the driver; executors do not need access to it."""
        return cls(Path(path).read_bytes(), path.endswith(".json"))

    def version_digest(self) -> str:
        """Return a digest of the file content, library name and library version, which determine the token counts."""
        library = tokenizers if self.is_json else sentencepiece
        return hashlib.sha256(
            f"{library.__name__} {library.__version__} ".encode() + self.content
        ).hexdigest()

    def encoder(self) -> Callable[[str], Sequence]:
        """Return a function that tokenizes text without special tokens, truncation or padding."""
        if not self.is_json:
            return sentencepiece.SentencePieceProcessor(model_proto=self.content).encode
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return partial(tokenizer.encode, add_special_tokens=False)


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    cache_dir: str,
    text: str = "text",
    carry: Sequence[str] = ("doc_id",),
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Compute ``n_bytes`` and ``n_tokens`` for each document's normalised text, and cache any new counts.

    Texts are converted to valid UTF-8, with null treated as empty, then passed to ``normalise`` if provided. No other
    normalisation is applied by default, since case and whitespace affect the count. The cache is a Parquet directory
    keyed by text digest and partitioned by tokenizer version. It is append-only; duplicate entries from concurrent
    runs or retries are identical and are deduplicated on read. A Bloom filter (``screen``) prunes cached texts before
    the shuffle.

    Null or empty texts have zero tokens, and long texts are not truncated. Returns one row per input row, including
    duplicates; empty input produces empty output. ``documents`` is read twice and must not change between reads.
    """
    spark = documents.sparkSession
    tokenizer = TokenizerFile.read(tokenizer_file)
    partition = f"{cache_dir}/tokenizer_digest={tokenizer.version_digest()}"
    normalised_text = (
        normalise(sanitize_text(text)) if normalise else sanitize_text(text)
    )
    texts = documents.select(carried(carry), normalised_text.alias("text")).withColumn(
        "digest", unhex(sha2("text", 256))
    )

    doc_digests = materialize(
        texts.select(
            "carried", "digest", octet_length("text").cast("long").alias("n_bytes")
        )
    )
    missing = materialize(
        doc_digests.select("digest")
        .distinct()
        .join(_stored(spark, partition), "digest", "left_anti")
    )
    if not missing.isEmpty():
        count_fn = partial(_count, tokenizer=tokenizer)
        uncached_texts = _get_uncached_texts(texts.drop("carried"), missing)
        map_batches(uncached_texts, count_fn, ["digest"], "n_tokens long").write.mode(
            "append"
        ).parquet(partition)

    counts = (
        _stored(spark, partition)
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    return unpack_carried_columns(
        doc_digests.join(prepare_skew_join_lookup(counts), "digest", "left"),
        "n_bytes",
        "n_tokens",
    )


def _stored(spark: SparkSession, partition: str) -> DataFrame:
    Files(spark, partition).make_folder(partition)
    return spark.read.schema("digest binary, n_tokens long").parquet(partition)


def _get_uncached_texts(texts: DataFrame, missing: DataFrame) -> DataFrame:
    """Return the text for each missing digest. Each task deduplicates locally before the single shuffle."""
    candidates, _ = screen(texts, missing)
    return candidates.dropDuplicates(["digest"]).join(missing, "digest", "left_semi")


def _count(batches: Batches, tokenizer: TokenizerFile) -> Batches:
    encode = tokenizer.encoder()
    for batch in batches:
        counts = [len(encode(text)) for text in batch["text"].to_pylist()]
        yield pa.record_batch(
            {"digest": batch["digest"], "n_tokens": pa.array(counts, pa.int64())}
        )
