"""Test paragraph and passage deduplication against brute-force paragraph and word n-gram comparisons."""

import numpy as np
import pytest

from foldsmith.llm import paragraph_dedup, queries
from foldsmith.llm.paragraph_dedup import Banding, remove_repeated_paragraphs
from tests.llm import brute_force
from tests.llm.corpora import TextGenerator, documents, with_edge_case_rows


def test_lsh_banding_meets_target_recall_at_threshold():
    banding = Banding.tuned(0.8, 0.995, 48)
    hashes = np.random.default_rng(0).integers(2**64, size=(4000, 50), dtype=np.uint64)
    left, right = (
        banding.keys(part.ravel(), np.arange(4001) * 45)
        for part in (hashes[:, :45], hashes[:, 5:])
    )
    assert (left == right).any(axis=1).mean() > 0.99 and banding.recall(0.2) < 0.02
    assert not (left[1:] == right[:-1]).any()
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.tuned(0.1, 0.995, 8)


def removal_mask(row) -> np.ndarray:
    mask = np.zeros(row.n_bytes, bool)
    for start, end in row.spans:
        mask[start:end] = True
    return mask


def test_removes_only_near_duplicate_paragraphs_and_duplicate_passages(spark):
    generator = TextGenerator(0)
    paragraph = generator.text(90)
    passage = generator.text(50)
    repeated_line = generator.text(30)
    texts = [
        f"{generator.text(25)}\n {generator.edited(paragraph, i % 2)}\r\n{i}\nfooter"
        for i in range(30)
    ]
    texts += [
        f"{generator.text(30 + i)} é {i} {passage} {generator.text(40)}"
        for i in range(20)
    ]
    texts += [
        f"{generator.text(60)} {passage.upper().replace(' ', chr(10), 3)}",
        f"{repeated_line}\n{repeated_line}",
    ]
    texts_by_id, rows = with_edge_case_rows(texts)
    paragraph_masks = brute_force.duplicate_paragraph_masks(texts_by_id)
    ngram_masks = brute_force.duplicate_ngram_masks(texts_by_id, 50)
    actual = sorted(remove_repeated_paragraphs(documents(spark, rows)).collect())
    assert [row.doc_id for row in actual] == list(texts_by_id) and sum(
        bool(row.spans) for row in actual
    ) == 49
    for row in actual:
        expected_mask = paragraph_masks[row.doc_id] | ngram_masks[row.doc_id]
        assert row.spans == brute_force.mask_to_spans(expected_mask)
        assert row.text.encode() == brute_force.remove_masked_bytes(
            texts_by_id[row.doc_id], expected_mask
        )


def test_shuffles_only_colliding_paragraphs_when_broadcast_is_disabled(
    spark, monkeypatch, salted_joins
):
    generator = TextGenerator(1)
    shuffled_counts = []
    original_first_copies = paragraph_dedup._first_copies

    def first_copies_spy(paragraphs_df, work):
        shuffled_counts.append(paragraphs_df.count())
        return original_first_copies(paragraphs_df, work)

    monkeypatch.setattr(paragraph_dedup, "_first_copies", first_copies_spy)
    texts = [generator.text(90) for _ in range(200)]
    texts_by_id = dict(
        enumerate(
            [
                *texts,
                texts[0],
                generator.edited(texts[1], 1),
                f"{generator.text(200)} {texts[2]}",
            ]
        )
    )
    paragraph_masks = brute_force.duplicate_paragraph_masks(texts_by_id)
    ngram_masks = brute_force.duplicate_ngram_masks(texts_by_id, 50)
    actual = {
        row.doc_id: row.spans
        for row in remove_repeated_paragraphs(documents(spark, texts_by_id)).collect()
    }
    assert actual == {
        doc_id: brute_force.mask_to_spans(paragraph_masks[doc_id] | ngram_masks[doc_id])
        for doc_id in texts_by_id
    }
    assert 4 <= shuffled_counts[0] < 50


def test_handles_empty_input(spark):
    assert remove_repeated_paragraphs(documents(spark, [])).count() == 0


def test_query_removes_all_long_duplicates_and_preserves_unique_text(
    spark, tiny_dir, given_texts
):
    paragraph_masks = brute_force.duplicate_paragraph_masks(given_texts)
    required_masks, allowed_masks = (
        brute_force.duplicate_ngram_masks(given_texts, n_words) for n_words in (50, 25)
    )
    rows = queries.repeated_paragraphs(spark, tiny_dir).collect()
    assert len(rows) == len(given_texts) and any(row.n_removed for row in rows)
    for row in rows:
        assert not (
            (paragraph_masks[row.doc_id] | required_masks[row.doc_id])
            & ~removal_mask(row)
        ).any()
        assert not (
            removal_mask(row)
            & ~(paragraph_masks[row.doc_id] | allowed_masks[row.doc_id])
        ).any()
        assert row.n_removed == removal_mask(row).sum()
