"""Tests for benchmark contamination detection against brute-force containment scores."""

import pytest

from foldsmith.llm import decontamination, queries, queries_sql
from foldsmith.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpora import TextGenerator, documents, with_edge_case_rows


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_detects_items_of_any_length_at_or_above_threshold(
    spark, request, monkeypatch, large_benchmark
):
    if large_benchmark:
        request.getfixturevalue("salted_joins")
        monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 0)
    generator = TextGenerator(0)
    items = {size: generator.text(size) for size in (3, 5, 9, 14, 20, 21, 54, 304)}
    suffixes = [
        " ".join(text.split()[start:])
        for size, text in items.items()
        for start in (0, size // 5, size // 5 + 1)
    ]
    texts = [
        f"{generator.text(300)} {suffix} {generator.text(300)}" for suffix in suffixes
    ]
    texts += [
        items[20].upper().replace(" ", ",\n"),
        f"{generator.text(50_000)} {items[9]} {items[14]} {items[9]}",
    ]
    texts_by_id, rows = with_edge_case_rows(texts)
    items |= {-1: None, -2: " ?! ", -3: items[14]}
    actual = find_contamination(
        documents(spark, rows), benchmark(spark, [*items.items(), (9, items[9])])
    ).collect()
    expected = brute_force.containment_scores(texts_by_id, items)
    assert (
        sorted(actual) == sorted((*pair, score) for pair, score in expected.items())
        and 0.8 in expected.values()
    )


def test_empty_tables(spark):
    docs = documents(spark, [(1, "some words"), (1, "some words"), (None, None)])
    assert_same_rows(drop_contaminated(docs, benchmark(spark, [])), docs)
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, {1: "some words"})
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_sql(queries_sql.CONTAMINATION_SQL, small_dir)
    assert len(expected)
    assert_same_rows(queries.contamination(spark, small_dir), expected)
