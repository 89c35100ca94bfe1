import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import top_matches
from cohortlens.llm.top_matches import Vectors, block_matches, partition_top_k


def brute_force_top_k(matches, k):
    """Return each query's top ``k`` non-self IDs and best scores from (query, id, score) tuples."""
    best_scores = {}
    for query_id, vec_id, score in sorted(
        matches, key=lambda match: (-match[2], match[1])
    ):
        if query_id != vec_id:
            best_scores.setdefault(query_id, {}).setdefault(vec_id, score)
    return {
        query_id: list(scores.items())[:k] for query_id, scores in best_scores.items()
    }


@pytest.mark.parametrize("held", [40, top_matches.HELD_MATCHES])
@pytest.mark.parametrize("k", [0, 1, 5, 100])
def test_ties_and_duplicate_ids_across_blocks_match_brute_force(monkeypatch, held, k):
    monkeypatch.setattr(top_matches, "HELD_MATCHES", held)
    rng = np.random.default_rng(k)

    def random_vectors(n):
        # Use few IDs and small integer values to force duplicate IDs and tied scores.
        return Vectors(
            rng.integers(-30, 30, n) * 2**58, rng.integers(-2, 3, (n, 3)) * 1.0
        )

    block_pairs = [
        (random_vectors(25), random_vectors(size)) for size in [1, 40, 3] * 10
    ]
    expected = [
        (query_id, vec_id, query_vector @ candidate_vector)
        for queries, block in block_pairs
        for query_id, query_vector in zip(*queries)
        for vec_id, candidate_vector in zip(*block)
    ]
    actual = [
        tuple(row.values())
        for batch in partition_top_k(block_pairs, k)
        for row in batch.to_pylist()
    ]
    assert all(query_id != vec_id for query_id, vec_id, _ in actual)
    assert brute_force_top_k(actual, k) == (brute_force_top_k(expected, k) if k else {})


def test_matches_below_current_top_k_are_not_rescored(monkeypatch):
    rescored_counts = []

    def block_matches_spy(*args):
        for matches in block_matches(*args):
            rescored_counts.append(len(matches))
            yield matches

    monkeypatch.setattr(top_matches, "block_matches", block_matches_spy)
    rng = np.random.default_rng(0)
    queries, *blocks = (
        Vectors(np.arange(100) + 100 * n, rng.normal(size=(100, 8))) for n in range(51)
    )
    result = pa.Table.from_batches(
        partition_top_k([(queries, block) for block in blocks], 10)
    )
    assert len(result) == 100 * 10
    assert sum(rescored_counts) < len(result) * len(blocks) / 4


def test_empty_partition_returns_no_matches():
    assert sum(map(len, partition_top_k([], 3))) == 0
