"""Test text metrics against a Python reference, robust estimates against a known distribution, and quality filtering."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.covariance import chi_square_quantile, fit_robust_covariance
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.queries import quality_verdicts
from tests.builders import collect_by_key, read_rows
from tests.llm.samples import (
    with_conflicting_columns,
    documents,
    canonicalize_rows,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_metrics(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_handle_edge_cases_duplicates_and_conflicting_columns():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#\r\n", " \n"], k=rng.randint(3, 60)))
        for _ in range(30)
    ]
    texts += [
        "a b c d e " * 2 + " ".join(map(str, range(num_unique_words)))
        for num_unique_words in (39, 40)
    ]
    rows = make_edge_case_rows(generate_text(3, 40_000) * 3) + [
        {"doc_id": 100, "text": text} for text in texts
    ]
    result_df = evaluate_quality(with_conflicting_columns(documents(rows)))
    actual = result_df.collect()
    expected = [
        (row["doc_id"], *reference_quality_metrics(row["text"])) for row in rows
    ]
    assert canonicalize_rows(row[:7] for row in actual) == canonicalize_rows(expected)
    assert all(row.distance is None and row.kept != row.base_failed for row in actual)
    assert not re.search("Python|Arrow", get_physical_plan(result_df))


def test_empty_input_returns_no_rows():
    assert evaluate_quality(documents([])).collect() == []


def test_estimate_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0.2], [0, 0.2, 2]])
    points = np.vstack(
        [
            rng.multivariate_normal([1, 2, 3], covariance, 4000),
            rng.normal([6, -3, 3], 0.3, (1000, 3)),
        ]
    )
    table = pa.table(
        {
            "group": [1] * 5000 + [2] * 4000 + [3] * 9,
            "point": [*points, *points[:4000], *points[:9]],
        }
    )
    estimates = {
        row.group: row
        for row in fit_robust_covariance(
            spark.createDataFrame(table), [0.01] * 3
        ).collect()
    }
    assert estimates.keys() == {1, 2}
    assert estimates[1].centre == pytest.approx([1, 2, 3], abs=0.1)
    clean_covariance = np.linalg.inv(np.reshape(estimates[2].precision, (3, 3)))
    assert clean_covariance == pytest.approx(covariance, abs=0.2)
    assert estimates[2].log_determinant == pytest.approx(
        np.linalg.slogdet(clean_covariance).logabsdet
    )
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, rel=0.01)


def test_outliers_are_detected_per_source():
    def generate_tabular_text(seed):
        return generate_text(seed).replace(" ", " | ")

    rows = [{"text": generate_text(seed), "source": "books"} for seed in range(400)]
    rows += [
        {"text": generate_tabular_text(seed), "source": None} for seed in range(60)
    ]
    # Synthetic texts that are deliberately corrupted.
    corrupted_texts = [
        generate_tabular_text(1),
        generate_text(1).upper(),
        generate_text(1).replace(" ", "$$$ "),
        re.sub("[aeiou]", "7", generate_text(1)),
    ]
    rows += [
        {"text": text, "source": source}
        for text in corrupted_texts
        for source in ("books", "too small")
    ]
    rows += [
        {"text": generate_text(9, num_words), "source": source}
        for num_words in (10, 20_000)
        for source in ("books", "too small")
    ]
    kept_by_doc = collect_by_key(evaluate_quality(documents(rows)), "doc_id", "kept")
    assert sorted(doc_id for doc_id in kept_by_doc if not kept_by_doc[doc_id]) == list(
        range(460, 468)
    )


def test_filter_decisions_match_quality_labels(spark, small):
    results_by_doc = collect_by_key(
        quality_verdicts(spark, small), "doc_id", *METRIC_COLUMNS, "kept"
    )
    assert {doc_id: row[:6] for doc_id, row in results_by_doc.items()} == {
        row["doc_id"]: reference_quality_metrics(row["text"])
        for row in read_rows(small, "documents")
    }
    labelled_results = [
        (row["quality"], results_by_doc[row["doc_id"]])
        for row in read_rows(small, "labels")
    ]
    assert (
        np.mean(
            [
                kept
                for quality, (*_, failed, kept) in labelled_results
                if quality == 1 and not failed
            ]
        )
        > 0.99
    )
    assert (
        np.mean(
            [
                kept
                for quality, (*_, failed, kept) in labelled_results
                if quality == 0 and not failed
            ]
        )
        < 0.1
    )
