import random
import re
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import hyperminhash, near_duplicates
from cohortlens.llm.components import connected_components
from cohortlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from cohortlens.runtime import create_local_df
from tests.llm.support import NO_BROADCAST, make_documents, random_text, words
from tests.support import sort_rows, session_settings, collect_sorted


def shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_clusters(rows):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in sets}
    for (a, left), (b, right) in combinations(sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            low, high = sorted((component[a], component[b]))
            component = {
                doc_id: low if c == high else c for doc_id, c in component.items()
            }
    return sort_rows((n, len(sets[n]), component[n], component[n] == n) for n in sets)


def apply_random_edits(original, n_edits, rng):
    edited = list(original)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = f"edit{rng.randrange(3)}"
    return " ".join(edited)


def make_edge_case_corpus():
    """Build rows with a loose cluster, a transitive chain, boilerplate and near-threshold pairs."""
    rng, chain = random.Random(5), words(2, 400)
    texts = [
        apply_random_edits(words(1, 100), rng.randrange(1, 6), rng) for _ in range(150)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts += [f"{random_text(3, 60)} {random_text(100 + n, n % 40)}" for n in range(80)]
    for n, size in enumerate([4, 8, 12, 40, 100, 400] * 4):
        base = words(300 + n, size + 4)
        texts += [" ".join(base), " ".join(base[: size * 3 // 4 + 4 - n // 12])]
    texts += [
        "Two\tWORDS",
        "two  words\n",
        "É",
        "é",
        "a\xa0b",
        "a b",
        None,
        "",
        " \n",
        " \n",
    ]
    return list(zip(rng.sample(range(-500, 10**6), len(texts)), texts))


@pytest.mark.parametrize(
    "alike, settings",
    [(SimilarityConfig(), {}), (SimilarityConfig(block_weight=20_000), NO_BROADCAST)],
)
def test_clusters_match_brute_force(spark, alike, settings):
    rows = make_edge_case_corpus()
    with session_settings(spark, settings):
        assert collect_sorted(
            near_duplicate_classes(make_documents(spark, rows), alike)
        ) == brute_force_clusters(rows)


def test_loose_cluster_without_source_document_is_resolved_via_hubs(spark, monkeypatch):
    rng = random.Random(6)
    original = words(1, 130)
    compare_inputs = []
    rows = [(n, apply_random_edits(original, 2, rng)) for n in range(800)]
    original_compare = near_duplicates._compare

    def compare_spy(candidates_df, *args):
        compare_inputs.append(candidates_df)
        return original_compare(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    assert collect_sorted(
        near_duplicate_classes(make_documents(spark, rows))
    ) == brute_force_clusters(rows)
    assert compare_inputs[-1].filter("challenges").count() < len(rows) / 100


def test_handles_edge_case_rows(spark):
    text = random_text(1, 50)
    long_text = random_text(2, 100_000)
    rows = [
        (None, text),
        (None, text),
        (1, text),
        (1, text),
        (2, text),
        (3, None),
        (4, None),
    ]
    rows += [
        (5, long_text),
        (6, f"{long_text} more"),
        (7, random_text(3, 9)),
        (7, random_text(4, 9)),
    ]
    df = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected = [*rows[:3], (3, None), (4, None), (5, long_text), max(rows[-2:])]
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == sort_rows(
        expected
    )


def test_empty_input(spark):
    assert near_duplicate_classes(make_documents(spark, [])).collect() == []


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [*pairwise(chain), *((999, n) for n in range(100, 200)), (500, 500)]
    components_df = connected_components(
        create_local_df(spark, edges, "node long, other long")
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1, 40), 0
    ) | dict.fromkeys([*range(101, 200), 999], 100)


def build_sketches(texts):
    sets = hyperminhash.build_shingle_sets(pa.array(texts), 5)
    return sets, hyperminhash.compute_registers(sets)


@pytest.mark.parametrize("size", [4, 20, 200, 2000])
def test_pairs_at_the_threshold_become_candidates(size):
    texts = [[f"{n}-{position}" for position in range(size + 4)] for n in range(200)]
    sets, full_registers = build_sketches([" ".join(text) for text in texts])
    subsets, subset_registers = build_sketches(
        [" ".join(text[size // 4 :]) for text in texts]
    )
    width = hyperminhash.band_width(0.75)
    densification_order = hyperminhash.densification_order()
    keys = [
        hyperminhash.band_keys(registers, width, densification_order)
        for registers in (full_registers, subset_registers)
    ]
    assert (keys[0] == keys[1]).any(axis=1).all()
    assert not (keys[0][1:] == keys[1][:-1]).any()
    estimates = [
        hyperminhash.estimate_jaccard(
            full_registers[n], sets.sizes[n], subset_registers[[n]], subsets.sizes[[n]]
        )
        for n in range(len(texts))
    ]
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert np.min(estimates) >= hyperminhash.candidate_threshold(0.75, size)


def test_expected_collisions_match_observed_for_disjoint_sets():
    sets, registers = build_sketches(
        [" ".join(f"{n}-{i}" for i in range(600)) for n in range(300)]
    )
    collision_counts = [
        np.count_nonzero((registers[:n] == registers[n]) & (registers[n] > 0), axis=1)
        for n in range(len(registers))
    ]
    expected = hyperminhash.expected_collisions(sets.sizes[0], sets.sizes[:1])[0]
    assert np.concatenate(collision_counts).mean() == pytest.approx(expected, rel=0.1)
