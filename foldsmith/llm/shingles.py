"""Word tokenization and shingling for batches of texts, using 64-bit hashes.

A word is a run of bytes other than ASCII whitespace. A text's shingles are its sequences of ``width`` consecutive
words, with A-Z lowercased. A shorter text yields one shingle of all its words, and a text with no words yields none.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldsmith.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    changes,
    sliding_uint64,
    mix64,
    concat_ranges,
    segment_sums,
)
from foldsmith.llm.batches import to_list_array, to_byte_buffer

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch: each word's byte span in ``data`` and its hash, with per-text word offsets in ``bounds``."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    data, text_bounds = to_byte_buffer(pc.ascii_lower(texts) if lower else texts)
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    hashes = _hash_spans(data, starts, ends - starts)
    return Words(
        data, text_bounds, starts, ends, hashes, np.searchsorted(starts, text_bounds)
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span by summing the hashes of its 8-byte chunks, each mixed with its distance from the span's end."""
    windows = sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, extra_chunks)
    offsets = concat_ranges(1, extra_chunks) << 3
    hashes[long_spans] += segment_sums(
        hash_chunks(starts[span_ids] + offsets, lengths[span_ids] - offsets),
        lengths_to_offsets(extra_chunks),
    )
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes, ignoring text boundaries."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.full(num_windows, width, np.uint64)
    for shift in range(width):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + num_windows]
    return combined


def shingle_sets(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingles of each sequence of word hashes, and the offsets of each set."""
    word_counts = np.diff(offsets)
    hashes_by_start = np.zeros(len(hashes), np.uint64)
    hashes_by_start[: max(len(hashes) - width + 1, 0)] = window_hashes(hashes, width)
    for count in range(1, width):
        starts = offsets[:-1][word_counts == count]
        hashes_by_start[starts] = window_hashes(
            hashes[(starts[:, None] + np.arange(count)).ravel()], count
        )[::count]

    shingle_counts = np.where(
        word_counts >= width, word_counts - width + 1, word_counts > 0
    )
    shingles = hashes_by_start[concat_ranges(offsets[:-1], shingle_counts)].view(
        np.int64
    )
    set_offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(set_offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = changes(shingles)
    is_distinct[set_offsets[:-1][shingle_counts > 0]] = True
    return shingles[is_distinct], lengths_to_offsets(
        segment_sums(is_distinct, set_offsets)
    )


def shingle_lists(texts: pa.Array, width: int) -> pa.Array:
    """Return each text's shingle set as an ``array<long>`` column."""
    words = split_words(texts)
    return to_list_array(*shingle_sets(words.hashes, words.bounds, width))
