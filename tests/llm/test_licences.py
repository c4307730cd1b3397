"""Test licence scanning against a brute-force reference and on realistic file layouts."""

import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from tallyhouse.llm.licence_templates import TEMPLATES, LicenceTemplate
from tallyhouse.llm.licences import scan_licences
from tallyhouse.llm.queries import licence_findings
from tests.builders import collect_by_key, read_rows
from tests.llm.samples import (
    with_conflicting_columns,
    documents,
    canonicalize_rows,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)


def dice_coefficient(left, right):
    left_bigrams = Counter(pairwise(left.split()))
    right_bigrams = Counter(pairwise(right.split()))
    return (
        2
        * (left_bigrams & right_bigrams).total()
        / (left_bigrams.total() + right_bigrams.total())
    )


@pytest.mark.parametrize("min_percent", [50, 80])
def test_pruning_does_not_drop_matches(min_percent):
    rng = random.Random(min_percent)
    templates = [
        LicenceTemplate(f"L{i:02}", "f", " ".join(rng.choices("abcde", k=i + 2)))
        for i in range(25)
    ]

    def mutate_text(text):
        return " ".join(
            rng.choices([word, "", f"{word} x", f"{word} a"], [20, 1, 1, 1])[0]
            for word in text.split()
        )

    def find_best_match(text):
        neg_score, licence = min(
            (-dice_coefficient(text, template.text), template.licence)
            for template in templates
        )
        return (
            (licence, pytest.approx(-neg_score))
            if -neg_score >= min_percent / 100
            else (None, None)
        )

    texts = [mutate_text(mutate_text(rng.choice(templates).text)) for _ in range(400)]
    actual = collect_by_key(
        scan_licences(documents(texts), templates, min_percent=min_percent),
        "doc_id",
        "licence",
        "score",
    )
    assert actual == dict(enumerate(map(find_best_match, texts)))
    assert 100 < sum(licence is not None for licence, _ in actual.values()) < 400


def test_detects_every_template_in_wrapped_comments():
    comments = [
        [f"# {line}" for line in textwrap.wrap(template.text.upper(), 60)]
        for template in TEMPLATES
    ]
    texts = [
        "\r\n".join(["Written by nobody", "#", *lines, "", generate_text(1)])
        for lines in comments
    ]
    matches_by_doc = collect_by_key(
        scan_licences(documents(texts)), "doc_id", "matches"
    )
    for doc_id, (template, lines) in enumerate(zip(TEMPLATES, comments)):
        top_match = matches_by_doc[doc_id][0]
        assert (top_match["licence"], top_match["family"], top_match["score"]) == (
            template.licence,
            template.family,
            1,
        )
        assert (top_match["first_line"], top_match["last_line"]) == (3, 2 + len(lines))


def test_detects_multi_paragraph_licence_and_inline_notice():
    bsd = max(
        (template.text for template in TEMPLATES if template.licence == "BSD-3-Clause"),
        key=len,
    )
    texts = [
        "Copyright (c) 2031 Made-up Name. All rights reserved.\n" + bsd,
        "Some words come first. Released under the MIT Licence. Many others follow it here.",
        "The otter was released under the bridge, without a licence.",
    ]
    matches_by_doc = collect_by_key(
        scan_licences(documents(texts)), "doc_id", "matches"
    )
    assert matches_by_doc[0][0]["shared"] > 200
    assert {
        doc_id: {match["licence"] for match in matches}
        for doc_id, matches in matches_by_doc.items()
    } == {
        0: {"BSD-3-Clause", "LicenseRef-All-Rights-Reserved"},
        1: {"MIT"},
        2: set(),
    }


def places(matches):
    return [
        (match["licence"], match["score"], match["first_line"], match["last_line"])
        for match in matches
    ]


def longest_text(licence):
    return max(
        (template.text for template in TEMPLATES if template.licence == licence),
        key=len,
    )


def test_detects_every_template_in_long_text_without_blank_lines():
    body = generate_text(1, 600).splitlines()
    wrapped = [textwrap.wrap(template.text.strip(), 80) for template in TEMPLATES]
    texts = ["\n".join([*body, *lines, *body]) for lines in wrapped]
    texts += [" ".join([*body, *lines, ".", *body]) for lines in wrapped]
    matches_by_doc = collect_by_key(
        scan_licences(documents(texts)), "doc_id", "matches"
    )
    for i, (template, lines) in enumerate(zip(TEMPLATES, wrapped)):
        assert places(matches_by_doc[i])[:1] == [
            (template.licence, 1, len(body) + 1, len(body) + len(lines))
        ]
        assert places(matches_by_doc[len(TEMPLATES) + i])[:1] == [
            (template.licence, 1, 1, 1)
        ]


def test_reports_multi_paragraph_header_and_adjacent_licence_once_each():
    paragraphs = re.split(
        r"\s(?=[12]\. |THIS SOFTWARE IS)", longest_text("BSD-2-Clause").strip()
    )
    bsd = "\n\n".join(
        textwrap.fill(paragraph, 80) for paragraph in paragraphs
    ).splitlines()
    mit = textwrap.wrap(longest_text("MIT").strip(), 80)
    body = generate_text(1, 600).splitlines()
    result = scan_licences(documents(["\n".join([*body, *bsd, *mit, *body])])).first()
    bsd_end = len(body) + len(bsd)
    assert places(result.matches) == [
        ("BSD-2-Clause", 1, len(body) + 1, bsd_end),
        ("MIT", 1, bsd_end + 1, bsd_end + len(mit)),
    ]


@pytest.mark.parametrize("min_percent", [50, 80])
def test_pruning_keeps_best_line_range(min_percent):
    rng = random.Random(min_percent)
    words = rng.choices("abcdefgh", k=20)
    template = LicenceTemplate("L", "f", " ".join(words))

    def generate_noisy_text():
        mutated = [
            word if rng.random() < (min_percent + 100) / 200 else "x" for word in words
        ]
        padded = [*rng.choices("abxyz", k=15), *mutated, *rng.choices("abxyz", k=15)]
        return "".join(
            word + rng.choice([" ", " ", " ", "\n", "\n\n"]) for word in padded
        )

    def compute_threshold_margin(lines):
        text_bigrams = Counter(pairwise(" ".join(lines).split()))
        template_bigrams = Counter(pairwise(words))
        return 200 * (text_bigrams & template_bigrams).total() - min_percent * (
            text_bigrams.total() + template_bigrams.total()
        )

    texts = [generate_noisy_text() for _ in range(100)]
    matches_by_doc = collect_by_key(
        scan_licences(documents(texts), [template], min_percent=min_percent),
        "doc_id",
        "matches",
    )
    for doc_id, lines in enumerate(text.split("\n") for text in texts):
        best_margin = max(
            compute_threshold_margin(lines[first:end])
            for end in range(len(lines) + 1)
            for first in range(end)
        )
        match_margins = [
            compute_threshold_margin(lines[first - 1 : last])
            for _, _, first, last in places(matches_by_doc[doc_id])
        ]
        assert max(match_margins, default=None) == (
            best_margin if best_margin >= 0 else None
        )
    assert 20 < sum(map(bool, matches_by_doc.values())) < 100


def test_handles_edge_cases_duplicates_and_conflicting_columns():
    long_text = generate_text(3, 100_000) + "\nLicensed under CC BY-SA 4.0."
    rows = make_edge_case_rows(long_text)
    result_df = scan_licences(with_conflicting_columns(documents(rows)))
    expected = [
        (row["doc_id"], "CC-BY-SA-4.0" if row["text"] == long_text else None)
        for row in rows
    ]
    assert canonicalize_rows(
        row[:2] for row in result_df.collect()
    ) == canonicalize_rows(expected)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))


def test_handles_empty_input_and_empty_template_list():
    assert scan_licences(documents([])).collect() == []
    assert scan_licences(documents(["a", "All rights reserved."]), []).select(
        "matches"
    ).collect() == [([],), ([],)]


def test_flags_exactly_the_sample_documents_with_a_notice(spark, small):
    flagged_ids = {
        row.doc_id for row in licence_findings(spark, small).collect() if row.licence
    }
    notice_pattern = re.compile(
        r"(Licensed|licensed|Released) under|All rights reserved"
    )
    assert (
        flagged_ids
        == {
            row["doc_id"]
            for row in read_rows(small, "documents")
            if notice_pattern.search(row["text"])
        }
        != set()
    )
