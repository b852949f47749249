"""Tests for near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from foldsmith.llm import embedding_dedup, queries, queries_sql
from foldsmith.llm.embedding_dedup import StableHashing, near_duplicate_vectors
from tests.helpers import assert_same_rows, run_sql
from tests.llm import brute_force

SCHEMA = "vec_id long, embedding array<double>, id string, keys string"
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [1.0, 2.0],
    [3.0, 6.1],
]


@pytest.mark.parametrize("rows", [100, 50_000, 10**9])
def test_pairs_at_threshold_share_lsh_bucket_for_any_row_count(rows):
    lsh = StableHashing.tuned(rows, 0.95, 0.9995, seed=0)
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(1).normal(size=(2000, 64, 2))
    )[0].transpose(2, 0, 1)
    similar = 0.95 * base + math.sqrt(1 - 0.95**2) * orthogonal
    assert (lsh.keys(base) == lsh.keys(similar)).any(axis=1).mean() > 0.995
    assert (
        lsh.keys(base) == lsh.keys(orthogonal)
    ).mean() < 2 * embedding_dedup.BUCKET_ROWS / rows + 1e-4


def test_pairs_are_counted_once_in_skewed_buckets(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BUCKET_ROWS", 40)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 60)
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=16) + rng.normal(0, 0.2, (150, 16))
    matrix = rng.permutation(
        np.vstack(
            [cluster, cluster[[0] * 100], 5 * cluster[:3], rng.normal(size=(150, 16))]
        )
    )
    vectors = {
        i * 2**33: vector
        for i, vector in enumerate([*matrix.tolist(), *EDGE_CASE_VECTORS * 2], -3)
    }
    rows = [
        (*row, "extra", "extra")
        for row in [*vectors.items(), (0, vectors[0]), (None, vectors[0])]
    ]
    edges = brute_force.similar_vector_pairs(vectors)
    components = brute_force.components(vectors, edges)
    degrees = Counter(vec_id for edge in edges for vec_id in edge)
    actual = near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA), recall=0.999999
    ).collect()
    assert sorted(actual) == [
        (vec_id, degrees[vec_id], components[vec_id], components[vec_id] == vec_id)
        for vec_id in vectors
    ]


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_EMBEDDINGS_SQL, small_dir)
    assert_same_rows(queries.near_duplicate_embeddings(spark, small_dir), expected)
