"""Test which documents each corpus pipeline stage drops and which are packed into sequences."""

import pytest

import corpus_pipeline
from tallyhouse.llm.frames import write_staging_table
from tests.llm.samples import (
    SYLLABLES,
    with_conflicting_columns,
    documents,
    make_edge_case_rows,
    generate_text,
)


def collect_doc_ids(df):
    return sorted(
        (row.doc_id for row in df.select("doc_id").collect()),
        key=lambda doc_id: (doc_id is None, doc_id),
    )


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean_rows = [
        {"text": generate_text(seed, lang=lang), "lang": lang}
        for seed, lang in enumerate(list(SYLLABLES) * 60)
    ]
    # Synthetic texts that are deliberately low-quality, mixed-language or duplicated.
    rejected_by_stage = {
        "quality_rules": [
            None,
            "too short",
            "again and " * 50,
            generate_text("junk").replace(" ", "### "),
        ],
        "language_id": [
            " ".join(
                generate_text("mixed", 400 if lang == "east" else 600, lang)
                for lang in SYLLABLES
            )
        ],
        "near_duplicates": [
            clean_rows[0]["text"],
            clean_rows[3]["text"] + " Kari loten.",
        ],
    }
    drop_stages = [None] * len(clean_rows) + [
        name for name, texts in rejected_by_stage.items() for _ in texts
    ]
    input_df = with_conflicting_columns(
        documents(
            [
                *clean_rows,
                *(text for texts in rejected_by_stage.values() for text in texts),
            ]
        )
    )
    input_df.write.parquet(str(tmp_path / "documents.parquet"))

    docs_df, expected = input_df, list(range(len(drop_stages)))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df, expected = write_staging_table(stage(spark, docs_df, str(tmp_path))), [
            doc_id for doc_id in expected if drop_stages[doc_id] != name
        ]
        assert (
            docs_df.columns == input_df.columns and collect_doc_ids(docs_df) == expected
        )
    assert collect_doc_ids(
        corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0")
    ) == list(range(len(clean_rows)))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", [6, 9, 10, 11, 11, None]),
        ("language_id", [3, 5, 6, 7, 8, 9, 10, 11, 11, None]),
        ("near_duplicates", [*range(11), None]),
        ("packing", [*range(12), 11, None]),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, name, expected):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(
        spark,
        with_conflicting_columns(
            documents(make_edge_case_rows(generate_text(3, 20_000)))
        ),
        "",
    )
    assert (
        collect_doc_ids(
            result_df.filter("start = 0") if name == "packing" else result_df
        )
        == expected
    )
    assert write_staging_table(stage(spark, documents([]), "")).collect() == []
