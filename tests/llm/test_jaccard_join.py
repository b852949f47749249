"""Test the Jaccard similarity join and connected components against a brute-force pairwise comparison."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldsmith.llm import queries, queries_sql, set_links
from foldsmith.llm.components import connected_components
from foldsmith.llm.jaccard_join import drop_near_duplicates, jaccard_join
from foldsmith.llm.prefix_signatures import PrefixScheme
from foldsmith.llm.workspace import workspace
from tests.helpers import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpora import TextGenerator, documents, with_edge_case_rows


@settings(deadline=None, max_examples=400)
@given(
    st.integers(1, 400),
    st.sampled_from([30, 80, 100]),
    st.integers(2, 3),
    st.floats(0, 1),
    st.integers(0, 999),
)
def test_sets_at_threshold_share_required_signatures(
    union_size, threshold_pct, combination_size, frequent_ratio, seed
):
    """Odd seeds cover the worst case, where tokens unique to one set come first in the token order."""
    rng = np.random.default_rng(seed)
    tokens = np.sort(rng.integers(-(2**63), 2**63 - 1, union_size))
    is_frequent = rng.random(union_size) < frequent_ratio
    ranks = rng.permutation(is_frequent.sum())
    scheme = PrefixScheme(
        Fraction(threshold_pct, 100), combination_size, tokens[is_frequent], ranks
    )
    ordered_tokens = np.concatenate(
        [tokens[~is_frequent], tokens[is_frequent][np.argsort(ranks)]]
    )
    exclusive, shared = np.split(
        ordered_tokens if seed % 2 else rng.permutation(tokens),
        [union_size * (100 - threshold_pct) // 100],
    )
    token_sets = [
        np.sort(np.concatenate([part, shared]))
        for part in np.split(exclusive, [rng.integers(len(exclusive) + 1)])
    ]
    signatures = [
        scheme.sign(token_set, np.array([0, len(token_set)]))[0]
        for token_set in token_sets
    ]
    assert (
        len(np.intersect1d(*signatures))
        >= scheme.needed(np.array([len(token_set) for token_set in token_sets])).max()
    )


def corpus() -> tuple[dict, list]:
    """Build a corpus with a large cluster of edited copies, an edit chain, a shared passage and borderline pairs."""
    generator = TextGenerator(0)
    base_text = generator.text(120)
    passage = generator.text(80)
    boundary_words = generator.text(14).split()
    chain = [generator.text(100)]
    for _ in range(12):
        chain.append(generator.edited(chain[-1], 2))
    texts = [generator.edited(base_text, i % 5) for i in range(150)] + chain
    texts += [f"{passage} {generator.text(n_words)}" for n_words in range(5, 35)]
    texts += [" ".join(boundary_words[:size]) for size in (14, 12, 10)] + [
        "Two Words",
        "two\twords",
        "two words more",
        "É",
        "é",
    ]
    return with_edge_case_rows(generator.random.permutation(texts).tolist())


@pytest.mark.parametrize("count_links", [False, True])
def test_join_matches_brute_force_when_large_clusters_span_blocks(
    spark, monkeypatch, count_links
):
    monkeypatch.setattr(set_links, "BLOCK_SETS", 16)
    texts_by_id, rows = corpus()
    shingle_sets = {
        doc_id: brute_force.shingles(text) for doc_id, text in texts_by_id.items()
    }
    edges = brute_force.similar_pairs(shingle_sets)
    roots = brute_force.components(shingle_sets, edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    expected = [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], degrees[doc_id])[
            : 3 + count_links
        ]
        for doc_id in texts_by_id
    ]
    assert (
        sorted(jaccard_join(documents(spark, rows), count_links=count_links).collect())
        == expected
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    empty_df = documents(spark, [])
    deduplicated_df = drop_near_duplicates(empty_df)
    assert deduplicated_df.columns == empty_df.columns and deduplicated_df.count() == 0
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(empty_df, threshold=0)


def test_connected_components_on_path_and_star_graphs(spark, salted_joins):
    path = np.random.default_rng(0).permutation(12).tolist()
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 200)), (77, 77)]
    with workspace(spark) as work:
        actual = connected_components(
            spark.createDataFrame(edges, "id long, root long"), work
        ).collect()
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_DOCUMENTS_SQL, small_dir)
    assert_same_rows(queries.near_duplicate_documents(spark, small_dir), expected)
