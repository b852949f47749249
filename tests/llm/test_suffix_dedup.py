"""Test deep-shallow suffix sorting against ``sorted``, and substring deduplication against a sliding-window scan."""

from hashlib import sha256

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from foldsmith.llm import queries, suffix_dedup
from foldsmith.llm.deep_shallow import sort_suffixes
from foldsmith.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.corpora import TextGenerator, documents, with_edge_case_rows

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a" * 20, b"ab" * 9, b"\x00", b"\xff", b"b"]), max_size=40
).map(b"".join)


@settings(deadline=None, max_examples=200)
@given(REPETITIVE_BYTES, st.sampled_from([8, 16, 17, 50]), st.integers(1, 3))
def test_sorts_suffixes_within_each_bucket(data, depth, n_buckets):
    data += b"a" * depth
    starts = np.arange(len(data) - depth + 1)
    order, is_new_key = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, starts % n_buckets, depth
    )
    keys = [
        (start % n_buckets, data[start : start + depth]) for start in order.tolist()
    ]
    assert sorted(order) == list(starts) and keys == sorted(keys)
    assert list(is_new_key) == [
        key != previous_key for key, previous_key in zip(keys, [None, *keys])
    ]


def expected_rows(texts_by_id: dict, length: int) -> list[tuple]:
    return [
        (
            doc_id,
            len(mask),
            brute_force.mask_to_spans(mask),
            brute_force.remove_masked_bytes(texts_by_id[doc_id], mask),
        )
        for doc_id, mask in brute_force.duplicate_substring_masks(
            texts_by_id, length
        ).items()
    ]


def test_removes_duplicates_with_edge_case_rows_and_high_frequency_passage(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "ROOM_PER_TEXT_BYTE", 0)
    generator = TextGenerator(0)
    passage = generator.text(12)
    halves = ["L" * 30, "ß" * 15]
    texts = [
        f"{generator.text(9)} {passage} {generator.text(i % 9)}" for i in range(400)
    ]
    texts += [
        *halves,
        "".join(halves),
        *(
            f"{delimiter}{'x' * size}{delimiter}"
            for size, delimiter in zip((49, 49, 50, 50), "1234")
        ),
    ]
    texts_by_id, rows = with_edge_case_rows(
        [*texts, *[generator.text(40)] * 200, "a" * 70, "very long text, " * 5]
    )
    actual = remove_duplicate_substrings(
        documents(spark, rows), partition_bytes=60_000
    ).collect()
    assert sorted(actual) == expected_rows(texts_by_id, 50)


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0
    short_texts = {1: "short", 2: "short", 3: None}
    assert sorted(
        remove_duplicate_substrings(documents(spark, short_texts)).collect()
    ) == expected_rows(short_texts, 50)


def test_query_hashes_deduplicated_text(spark, tiny_dir, given_texts):
    assert sorted(queries.repeated_strings(spark, tiny_dir).collect()) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in expected_rows(given_texts, 50)
    ]
