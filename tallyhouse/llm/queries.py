"""Run the corpus operators on full tables with production settings, replacing large outputs with digests.

Each query takes a Spark session and the directory containing the ``documents``, ``pages`` and ``embeddings`` Parquet
tables. The tokenizer directory defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, sha2, size

from tallyhouse.llm.byte_bpe import decode_ids, encode_texts, read_ranks
from tallyhouse.llm.frames import sanitize_text
from tallyhouse.llm.language import identify_languages, train_language_model
from tallyhouse.llm.licences import scan_licences
from tallyhouse.llm.near_duplicates import group_near_duplicates
from tallyhouse.llm.neighbours import build_index, search
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.url_rules import ALLOW, BLOCK, apply_url_rules, build_rule_table
from tallyhouse.session import new_shared_path, configure_session

# Default URL rules as (action, host, path).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
_SMALL_FILE_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table after applying the session settings that the operators require."""
    return configure_session(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it across all cores if it is a single small file."""
    documents = read_corpus_table(spark, data_dir, "documents")
    in_large_file = col("_metadata.file_size") > _SMALL_FILE_BYTES
    if len(documents.inputFiles()) == 1 and documents.filter(in_large_file).isEmpty():
        return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return documents


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Iterable[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL. Unmatched pages are allowed."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), build_rule_table(spark, rules)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers by language and source."""
    return evaluate_quality(read_documents(spark, data_dir))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(
        read_documents(spark, data_dir), tokenizer_file, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document, with the matching lines."""
    return scan_licences(read_documents(spark, data_dir))


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing shards by byte size.

    A document's size is its text length in bytes plus one separator byte. A null text is treated as empty.
    """
    text = sanitize_text("text")
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(text)
    )
    assigned = assign_shards(
        documents,
        octet_length(text) + 1,
        text,
        num_shards,
        carry=["doc_id", "text_crc32"],
    )
    null_grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        null_grown_shard,
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded bytes."""
    ranks = read_ranks(tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    return encode_texts(read_documents(spark, data_dir), ranks).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        sha2(decode_ids(col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_stride: int = 100
) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is a multiple of ``query_stride``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings), embeddings.filter(col("vec_id") % query_stride == 0)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and an 80% Jaccard similarity threshold."""
    return group_near_duplicates(read_documents(spark, data_dir), shingle_words=4)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third are ``held_out`` from training to evaluate accuracy."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    documents = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    model = train_language_model(documents.filter(~col("held_out")))
    return identify_languages(documents, model, carry=["doc_id", "held_out"])


def cached_token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
    max_tokens: int = 4096,
) -> DataFrame:
    """Return each document's byte and token counts and an ``over_limit`` flag. Use a new cache if no ``cache_dir``."""
    tokenizer_file = tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    counts_df = count_tokens(
        read_documents(spark, data_dir),
        tokenizer_file,
        cache_dir or new_shared_path(spark),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > max_tokens)
