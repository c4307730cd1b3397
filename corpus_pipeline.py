"""Corpus pipeline from raw documents to training sequences: quality and language filters, deduplication and packing.

Each stage takes the session, the previous stage's output and the input table directory. Filter stages preserve all
input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct

from tallyhouse.llm.frames import write_staging_table
from tallyhouse.llm.language import has_letter, identify_languages, train_language_model
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    read_documents,
    tokenizer_path,
)
from tallyhouse.session import configure_session

MIN_LANGUAGE_SCORE = 0.5


def keep_usual_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, repetitive or outliers within their source.

    A null language or source is treated as its own group. Duplicate rows are either all kept or all dropped.
    """
    configure_session(spark)
    wrapped = docs.select(struct("*").alias("document"), "text", "lang", "source")
    return (
        evaluate_quality(wrapped, carry=["document"])
        .filter("kept")
        .select("document.*")
    )


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose best language score is below ``MIN_LANGUAGE_SCORE``.

    The model is trained on documents with a ``lang`` label. If there are none, only the letter check applies. A null or
    incorrect label does not cause a document to be dropped. Duplicate rows are either all kept or all dropped.
    """
    configure_session(spark)
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter(col("text")))
    predictions = identify_languages(
        docs.select(struct("*").alias("document"), "text"), model, carry=["document"]
    )
    return predictions.filter(col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest id in each near-duplicate cluster.

    Documents match when they share 80% of their five-word shingles. Texts with no words never match. Rows with a null
    id are deduplicated by exact text.
    """
    configure_session(spark)
    return drop_near_duplicates(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their ids. Null text counts as empty."""
    configure_session(spark)
    segments = pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT)
    return segments.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_usual_quality),
    ("language_id", keep_clear_language),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared staging directory."""
    df = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        df = write_staging_table(stage(spark, df, sf_dir))
    return df
