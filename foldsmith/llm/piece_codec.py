"""SentencePiece encoding by streaming Viterbi search, and decoding.

For a unigram model the search maximises the pieces' log probabilities. A BPE model's scores are merge ranks, and
their sum means nothing. There the search admits only neighbours that merging would leave as they are: exactly one
path through any text consists of such pairs, and it is the text's BPE encoding. Either way the ids are those of
the ``sentencepiece`` library, which is used only to read the model and to normalise text.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from foldsmith.llm.arrays import lengths_to_offsets, changes
from foldsmith.llm.batches import (
    to_list_array,
    broadcast_with_worker_cache,
    to_byte_buffer,
    sanitized_text,
    with_batch_columns,
)
from foldsmith.llm.viterbi import StreamingViterbi
from foldsmith.llm.vocabulary import BPE, UNIGRAM, piece_model_type

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0
PAIR_CACHE_SIZE = 1 << 15

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Append ``ids`` and ``n_tokens``, without begin or end marks. A null or empty text has no ids."""
    codec = broadcast_with_worker_cache(
        docs.sparkSession, Path(model_file).read_bytes(), PieceCodec
    )

    def encoded(texts: pa.Array) -> tuple:
        ids = codec().encode(texts.to_pylist())
        return ids, ids.value_lengths()

    return with_batch_columns(
        docs, encoded, "ids array<int>, n_tokens long", sanitized_text()
    )


def decode(encoded: DataFrame, model_file: str | Path) -> DataFrame:
    """Append ``decoded``, the text of ``ids``. No ids give an empty text; a null or invalid id is the unknown piece."""
    codec = broadcast_with_worker_cache(
        encoded.sparkSession, Path(model_file).read_bytes(), PieceCodec
    )
    ids = F.coalesce(F.col("ids").cast("array<long>"), F.array())
    return with_batch_columns(
        encoded, lambda batch: [codec().decode(batch)], "decoded string", ids
    )


def encode_verified(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Like :func:`encode`, and decode the ids again: ``round_trip`` tells whether that restores the text.

    It does not where the model normalises or lacks a character, or where the text itself holds U+2581.
    """
    codec = broadcast_with_worker_cache(
        docs.sparkSession, Path(model_file).read_bytes(), PieceCodec
    )

    def verified(batch: pa.Array) -> tuple:
        texts = batch.to_pylist()
        ids = codec().encode(texts)
        return (
            ids,
            ids.value_lengths(),
            [text == again for text, again in zip(texts, codec().decode(ids))],
        )

    return with_batch_columns(
        docs,
        verified,
        "ids array<int>, n_tokens long, round_trip boolean",
        sanitized_text(),
    )


class PieceCodec:
    """One unigram or BPE model, ready to encode and decode batches inside a task."""

    def __init__(self, model: bytes) -> None:
        self._library = library = SentencePieceProcessor(model_proto=model)
        numbers = range(library.get_piece_size())
        special = (
            library.is_control,
            library.is_unknown,
            library.is_byte,
            library.is_unused,
        )
        self._ids = {
            library.id_to_piece(n): n
            for n in numbers
            if not any(test(n) for test in special)
        }
        self._byte_ids = {
            int(library.id_to_piece(n)[1:-1], 16): n
            for n in numbers
            if library.is_byte(n)
        }
        self._scores = {
            piece: library.get_score(number) for piece, number in self._ids.items()
        }
        self._adds_space = library.normalize("a").startswith(SPACE_MARK)

        surfaces = {
            number: piece.replace(SPACE_MARK, " ").encode()
            for piece, number in self._ids.items()
        }
        surfaces |= {number: bytes([byte]) for byte, number in self._byte_ids.items()}
        surfaces[library.unk_id()] = library.decode([library.unk_id()]).encode()
        self._surfaces = pa.array(
            [surfaces.get(number, b"") for number in numbers], pa.large_binary()
        )

        kind = piece_model_type(model)
        if kind == UNIGRAM:
            unknown = min(self._scores.values()) - UNKNOWN_PENALTY
            self._search = StreamingViterbi(
                self._scores, unknown, lambda left, right: True, self._piece_ids
            )
        elif kind == BPE:
            stable = lru_cache(PAIR_CACHE_SIZE)(self._survives_merging)
            self._search = StreamingViterbi(
                dict.fromkeys(self._scores, 0.0), 0.0, stable, self._piece_ids
            )
        else:
            raise ValueError("Only unigram and BPE SentencePiece models are supported")

    def encode(self, texts: list[str]) -> pa.Array:
        encoded = [
            np.array(self._search.encode(self._words(text)), np.int32) for text in texts
        ]
        if not self._byte_ids:
            encoded = [
                ids[changes(ids) | (ids != self._library.unk_id())] for ids in encoded
            ]
        return to_list_array(
            np.concatenate(encoded), lengths_to_offsets([len(ids) for ids in encoded])
        )

    def decode(self, encoded: pa.Array) -> list[str]:
        ids = encoded.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._library.unk_id()
        )
        data, piece_bounds = to_byte_buffer(self._surfaces.take(ids))
        texts = []
        for start, end in pairwise(
            piece_bounds[lengths_to_offsets(encoded.value_lengths().to_numpy())]
        ):
            if self._adds_space and start < end and data[start] == ord(" "):
                opening = self._library.id_to_piece(
                    int(ids[np.searchsorted(piece_bounds, start, "right") - 1])
                )
                start += opening.startswith(SPACE_MARK)
            texts.append(_decode_utf8(data[start:end].tobytes()))
        return texts

    def _words(self, text: str) -> Iterator[str]:
        """The normalised text, cut after every space mark."""
        return filter(
            None,
            self._library.normalize(text)
            .replace(SPACE_MARK, f"{SPACE_MARK} ")
            .split(" "),
        )

    def _piece_ids(self, piece: str) -> tuple[int, ...]:
        if piece in self._ids:
            return (self._ids[piece],)
        return (
            tuple(self._byte_ids[byte] for byte in piece.encode())
            if self._byte_ids
            else (self._library.unk_id(),)
        )

    def _survives_merging(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces, best pair first, ends in just these pieces."""
        symbols = list(left + right)
        while joins := [
            (-self._scores[first + second], at)
            for at, (first, second) in enumerate(pairwise(symbols))
            if first + second in self._scores
        ]:
            _, at = min(joins)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols == ([left, right] if left else [right])


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8 with one replacement character for each byte that belongs to no character."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))
