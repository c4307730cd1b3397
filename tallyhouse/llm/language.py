"""Language identification using a byte-level CNN trained on the corpus's own labels."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    greatest,
    length,
    lit,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from tallyhouse.llm.arrays import byte_view
from tallyhouse.llm.byte_network import ByteNetwork
from tallyhouse.llm.frames import (
    Batches,
    carried,
    map_batches,
    sanitize_text,
    unpack_carried_columns,
)
from tallyhouse.plans.ranking import top_per_key

UNDETERMINED = "und"
_TRAINING_STEPS = 400
_STEPS_PER_LANGUAGE = 50


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels in class order. ``network`` is None if there are no languages."""

    languages: tuple[str, ...]
    network: ByteNetwork | None


def has_letter(text: Column) -> Column:
    """Return whether the text contains a Unicode letter, which language identification requires."""
    return text.rlike(r"\p{L}")


def train_language_model(
    documents: DataFrame,
    text: str = "text",
    label: str = "lang",
    sample_rows: int = 8000,
    sample_characters: int = 2000,
) -> LanguageModel:
    """Train a language classifier on a bounded sample. The result is deterministic for the same input rows.

    The sample has at most ``sample_rows`` distinct texts, selected by hash with an equal quota per label. Longer texts
    contribute ``sample_characters`` characters from a hash-based offset. Rows with a null label or no letters are
    ignored; if no rows remain, the model is empty.

    Raises ``ValueError`` if there are more labels than ``sample_rows``, since the sample could not cover them all.
    """
    labelled = (
        documents.select(
            col(label).cast("string").alias("label"), sanitize_text(text).alias("text")
        )
        .filter(col("label").isNotNull() & has_letter(col("text")))
        .withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
    )
    label_counts = labelled.groupBy("label").agg(
        approx_count_distinct("draw").alias("texts")
    )
    label_counts = label_counts.orderBy("label").take(sample_rows + 1)
    if len(label_counts) > sample_rows:
        raise ValueError(
            f"{label} has more labels than a sample of {sample_rows} rows can hold; raise sample_rows."
        )
    if not label_counts:
        return LanguageModel((), None)

    quota = sample_rows // len(label_counts)
    # Downsample to just over the quota first so that a common language does not skew the ranking stage.
    fractions = create_map(
        *(
            lit(item)
            for row in label_counts
            for item in (row.label, (1.2 * quota + 20) / row.texts)
        )
    )
    start = col("draw") % greatest(length("text") - sample_characters + 1, lit(1)) + 1
    candidates = labelled.filter(col("draw") / 2.0**63 < fractions[col("label")])
    excerpts = candidates.withColumn(
        "text", substring("text", start.cast("int"), sample_characters)
    ).distinct()
    sample = top_per_key(excerpts, ["label"], ["draw", "text"], quota).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("position", "ascending")])

    labels = sample["label"].combine_chunks().dictionary_encode()
    steps = _TRAINING_STEPS + _STEPS_PER_LANGUAGE * len(labels.dictionary)
    network = ByteNetwork.train(
        *_to_network_input(sample["text"].combine_chunks()),
        labels.indices.to_numpy(),
        steps,
    )
    return LanguageModel(tuple(labels.dictionary.to_pylist()), network)


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    text: str = "text",
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's most probable language as ``lang_pred`` and its probability as ``score``.

    Prediction uses only the text. The full text is split into fixed-length windows whose probabilities are averaged,
    so a mixed-language text scores roughly the fraction in its main language. Ties are broken by language name. Null
    texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty. Returns one row
    per input row, including duplicates; empty input gives empty output. No shuffle is required.
    """
    texts = documents.select(carried(carry), sanitize_text(text).alias("text"))
    texts = texts.withColumn("readable", has_letter(col("text")))
    predictions = map_batches(
        texts,
        partial(_predict, model=model),
        ["carried"],
        "lang_pred string, score double",
    )
    return unpack_carried_columns(predictions, "lang_pred", "score")


def _to_network_input(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return byte_view(pc.utf8_lower(texts))


def _predict(batches: Batches, model: LanguageModel) -> Batches:
    labels = pa.array([UNDETERMINED, *model.languages])
    for batch in batches:
        scores = np.zeros((len(batch), len(labels)))
        if model.network:
            has_letter_mask = batch["readable"].to_numpy(zero_copy_only=False)
            scores[:, 1:] = (
                model.network.classify(*_to_network_input(batch["text"]))
                * has_letter_mask[:, None]
            )
        yield pa.record_batch(
            {
                "carried": batch["carried"],
                "lang_pred": labels.take(scores.argmax(axis=1)),
                "score": scores.max(axis=1).clip(0, 1),
            }
        )
