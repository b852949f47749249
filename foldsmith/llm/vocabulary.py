"""Utilities for locating and parsing public tokenizer files."""

import os
from collections.abc import Iterator
from pathlib import Path

# Field numbers and model types of the SentencePiece model format.
_TRAINER_SPEC, _MODEL_TYPE = 2, 3
UNIGRAM, BPE = 1, 2

_FIXED_WIDTHS = {1: 8, 5: 4}


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def piece_model_type(model_proto: bytes) -> int:
    """Return the SentencePiece model type (such as unigram or BPE), which the Python API does not expose."""
    trainer_spec = b"".join(
        value
        for field_number, value in _fields(model_proto)
        if field_number == _TRAINER_SPEC
    )
    return dict(_fields(trainer_spec)).get(_MODEL_TYPE, UNIGRAM)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each top-level field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (_FIXED_WIDTHS[wire_type], offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
