"""Exact token counting without materialising the full encoding of a text.

Texts are split at safe token boundaries, the distinct chunks of a batch are encoded together, and only their
token counts are kept and summed. Text batches and encoder batches are both sized by bytes, so memory use does not
depend on text length, and each distinct word is encoded once per batch.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from foldsmith.llm.arrays import segment_sums
from foldsmith.llm.batches import (
    balanced_slices,
    from_byte_buffer,
    broadcast_with_worker_cache,
    to_byte_buffer,
    sanitized_text,
    with_batch_columns,
)
from foldsmith.llm.piece_codec import SPACE_MARK

TEXT_BATCH_BYTES = 1 << 23
ENCODER_BATCH_BYTES = 1 << 15

# Non-ASCII code points that at least one tokenizer treats as whitespace.
_MULTIBYTE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200C),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x2581,
    0x3000,
]


def count_tokens(
    docs: DataFrame, tokenizer_file: str | Path, batch_bytes: int = TEXT_BATCH_BYTES
) -> DataFrame:
    """Append ``n_bytes`` and ``n_tokens``; both are 0 for a null or empty text.

    ``tokenizer_file`` is a ``.json`` file for ``tokenizers`` or a ``.model`` file for ``sentencepiece``. No special
    tokens are added and nothing is truncated or padded. If the tokenizer has no known safe split boundary, each
    text is encoded as a single chunk.
    """
    path = Path(tokenizer_file)
    if path.suffix not in _LOADERS:
        raise ValueError(
            f"A tokenizer file must end in one of {tuple(_LOADERS)}, unlike {path.name}"
        )
    get_encoder = broadcast_with_worker_cache(
        docs.sparkSession, path.read_bytes(), _LOADERS[path.suffix]
    )
    schema = "n_bytes long, n_tokens long"
    return with_batch_columns(
        docs,
        lambda texts: _count_batch_tokens(get_encoder(), texts),
        schema,
        sanitized_text(),
        size=batch_bytes,
    )


@dataclass(frozen=True)
class _Encoder:
    """Tokenizer adapter. ``lengths`` counts tokens per string; ``prefix`` is first prepended to each non-empty text."""

    lengths: Callable[[list[str]], list[int]]
    splits_at_words: bool
    prefix: str = ""


def _count_batch_tokens(
    encoder: _Encoder, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    data, text_offsets = to_byte_buffer(texts)
    byte_counts = np.diff(text_offsets)
    if encoder.prefix:
        data, text_offsets = to_byte_buffer(
            pa.array([text and encoder.prefix + text for text in texts.to_pylist()])
        )
    is_boundary = (
        _mark_word_ends(data)
        if encoder.splits_at_words
        else np.zeros(len(data) + 1, bool)
    )
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = from_byte_buffer(data, chunk_offsets).dictionary_encode()
    distinct_chunks = chunks.dictionary.view(pa.string())
    token_counts = np.zeros(len(distinct_chunks), np.int32)
    for batch_slice in balanced_slices(distinct_chunks, ENCODER_BATCH_BYTES):
        token_counts[batch_slice] = encoder.lengths(
            distinct_chunks[batch_slice].to_numpy(zero_copy_only=False).tolist()
        )
    return byte_counts, segment_sums(
        token_counts[chunks.indices.to_numpy()],
        np.searchsorted(chunk_offsets, text_offsets),
    )


def _mark_word_ends(data: np.ndarray) -> np.ndarray:
    """Mark each space or line feed that follows a non-whitespace character."""
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    multibyte_ends = np.flatnonzero(is_word_end[1:] & (data >= 0x80)) + 1
    trailing_bytes = (
        data[multibyte_ends - 2].astype(np.int32) << 8 | data[multibyte_ends - 1]
    )
    is_word_end[multibyte_ends] = ~np.isin(
        trailing_bytes,
        [int.from_bytes(chr(code).encode()[-2:]) for code in _MULTIBYTE_SPACES],
    )
    return is_word_end


def _load_json_tokenizer(content: bytes) -> _Encoder:
    """Load a Hugging Face tokenizer from JSON.

    Word splitting relies on the byte-level regex never merging whitespace with the end of the preceding word.
    """
    # A task has one core, but the library would start a thread for each core of the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    has_cross_word_tokens = any(
        token.rstrip or token.content.split() != [token.content]
        for token in added_tokens
    )
    return _Encoder(
        lambda chunks: [
            len(encoding)
            for encoding in tokenizer.encode_batch_fast(
                chunks, add_special_tokens=False
            )
        ],
        is_plain_byte_level
        and tokenizer.normalizer is None
        and not has_cross_word_tokens,
    )


def _load_piece_model(content: bytes) -> _Encoder:
    """Load a SentencePiece model. Splitting is safe if whitespace is preserved and no piece crosses a word end."""
    model = SentencePieceProcessor(model_proto=content)
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    preserves_whitespace = model.normalize("a \t ").endswith(
        f"a{SPACE_MARK}\t{SPACE_MARK}"
    )
    can_split = preserves_whitespace and not any(
        SPACE_MARK in piece.lstrip(SPACE_MARK) or "\n" in piece[1:] for piece in pieces
    )
    prefix = " " if can_split and model.normalize("a").startswith(SPACE_MARK) else ""
    if prefix:
        model = SentencePieceProcessor(model_proto=content + _WITHOUT_DUMMY_PREFIX)
    return _Encoder(
        lambda chunks: [len(ids) for ids in model.encode(chunks, num_threads=1)],
        can_split,
        prefix,
    )


# Appended to a SentencePiece model, these bytes set ``normalizer_spec.add_dummy_prefix`` to false.
_WITHOUT_DUMMY_PREFIX = b"\x1a\x02\x18\x00"

_LOADERS = {".json": _load_json_tokenizer, ".model": _load_piece_model}
