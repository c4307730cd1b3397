"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.minhash import CirculantMinHash, shingle_sets
from tallyhouse.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.builders import collect_by_key
from tests.llm.samples import (
    with_conflicting_columns,
    documents,
    canonicalize_rows,
    make_edge_case_rows,
    generate_text,
)


def get_shingles(text, width=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def find_connected_components(nodes, edges):
    components = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(components[endpoint] for endpoint in edge)
        if low != high:
            components = {
                node: low if component_id == high else component_id
                for node, component_id in components.items()
            }
    return components


def reference_duplicate_groups(texts):
    shingles = [get_shingles(text) for text in texts]
    edges = [
        (i, j)
        for i, j in combinations(range(len(shingles)), 2)
        if shingles[i]
        and 100 * len(shingles[i] & shingles[j]) >= 80 * len(shingles[i] | shingles[j])
    ]
    return {
        doc_id: (len(shingles[doc_id]), component_id)
        for doc_id, component_id in find_connected_components(
            range(len(shingles)), edges
        ).items()
    }


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def test_minhash_signatures_approximate_jaccard_similarity():
    words = [f"w{i}" for i in range(3000)]
    minhash = CirculantMinHash.drawn(1024)
    texts = [" ".join(words[start : start + 1000]) for start in (0, 111, 500, 2000)]
    base_signature, *other_signatures = map(
        minhash.signature, shingle_sets(pa.array(texts), 1)
    )
    assert [
        np.mean(base_signature == signature) for signature in other_signatures
    ] == pytest.approx([0.8, 1 / 3, 0], abs=0.05)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(400, 500))]
    edges += [rng.sample(range(600, 900), 2) for _ in range(200)]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "id long, smaller long"
    )
    expected = {
        node: component_id
        for node, component_id in find_connected_components(range(900), edges).items()
        if node != component_id
    }
    assert (
        collect_by_key(connected_components(edges_df), "id", "component_id") == expected
    )


@pytest.mark.parametrize("block_documents", [3, 256])
def test_finds_all_duplicates_in_large_buckets(block_documents):
    rng = random.Random(2)
    texts = [
        apply_random_edits(generate_text("copied", 100), rng.randint(0, 4), rng)
        for _ in range(80)
    ]
    texts += [
        f"{generate_text('passage', 80)} {generate_text(seed, rng.choice([10, 20, 30]))}"
        for seed in range(60)
    ]
    texts += [apply_random_edits(text, 2, rng) for text in texts[::3]]
    texts += [
        " ".join(generate_text("chain", 300).split()[start : start + 100])
        for start in range(0, 200, 9)
    ]
    texts += [generate_text(seed).upper() for seed in range(10)] + [
        generate_text(seed) for seed in range(20)
    ]
    rng.shuffle(texts)
    grouped_df = group_near_duplicates(
        documents(texts), block_documents=block_documents
    )
    assert collect_by_key(
        grouped_df, "doc_id", "n_shingles", "component_id"
    ) == reference_duplicate_groups(texts)


def test_threshold_is_inclusive_and_short_texts_form_one_shingle():
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size + 4))
        for prefix, size in zip("aabb", (100, 80, 100, 79))
    ]
    texts += ["One two", "one\tTWO ", "one two three", "É", "é"]
    components = collect_by_key(
        group_near_duplicates(documents(texts)), "doc_id", "component_id"
    )
    assert components == dict(enumerate([0, 0, 2, 3, 4, 4, 6, 7, 8]))


def test_handles_edge_cases_duplicates_and_conflicting_columns():
    long_text = generate_text(3, 100_000)
    rows = [
        *make_edge_case_rows(long_text),
        {"doc_id": 50, "text": long_text + " more"},
        {"doc_id": None, "text": generate_text(2)},
    ]
    input_df = with_conflicting_columns(documents(rows))
    canonical_ids = {11: 10, 50: 9}
    assert canonicalize_rows(
        group_near_duplicates(input_df).collect()
    ) == canonicalize_rows(
        (
            doc_id := row["doc_id"],
            len(get_shingles(row["text"])),
            canonical_ids.get(doc_id, doc_id),
            doc_id not in canonical_ids,
        )
        for row in rows
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert canonicalize_rows(
        deduplicated_df.select("doc_id").collect()
    ) == canonicalize_rows([doc_id] for doc_id in [*range(11), None])


@pytest.mark.parametrize("texts", [[], [None, "", None]])
def test_handles_input_without_words(texts):
    assert collect_by_key(
        group_near_duplicates(documents(texts)), "doc_id", "kept"
    ) == dict.fromkeys(range(len(texts)), True)
