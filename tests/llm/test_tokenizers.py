"""Test SentencePiece IDs and token counts against the reference ``sentencepiece`` and ``tokenizers`` libraries."""

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from foldsmith.llm import piece_codec, queries, viterbi
from foldsmith.llm.piece_codec import PieceCodec
from foldsmith.llm.token_counts import count_tokens
from foldsmith.llm.viterbi import StreamingViterbi
from foldsmith.llm.vocabulary import tokenizer_file
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

SENTENCEPIECE_MODEL = tokenizer_file(queries.PIECE_MODEL)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "▁",
    "the",
    "in",
    "er",
    "a",
    "'s",
    "é",
    "語",
    "🙂",
    "7",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def bpe():
    return PieceCodec(SENTENCEPIECE_MODEL.read_bytes()), SentencePieceProcessor(
        model_file=str(SENTENCEPIECE_MODEL)
    )


@settings(deadline=None, max_examples=300)
@given(text=TEXTS)
def test_bpe_encoding_matches_sentencepiece(bpe, text):
    codec, reference = bpe
    assert codec.encode([text]).to_pylist() == [reference.encode(text)]


@settings(deadline=None, max_examples=300)
@given(
    ids=st.lists(
        st.integers(0, 0) | st.integers(3, 300) | st.integers(300, 31_999), max_size=8
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(bpe, ids):
    codec, reference = bpe
    assert codec.decode(pa.array([[1, *ids, 2]])) == [reference.decode([1, *ids, 2])]


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a unigram model with ``<unk>`` followed by the given pieces. Type 1 is NORMAL and 2 is UNKNOWN."""
    pieces = [
        (b"<unk>", 0, 2),
        *((piece.encode(), score, 1) for piece, score in scores.items()),
    ]
    return b"".join(
        struct.pack(
            f"<4B{len(text)}sBf2B",
            10,
            len(text) + 9,
            10,
            len(text),
            text,
            21,
            score,
            24,
            piece_type,
        )
        for text, score, piece_type in pieces
    )


def test_codec_matches_sentencepiece_on_synthetic_unigram_model():
    rng = random.Random(0)
    pieces = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(60)
    }
    model = build_unigram_model(
        {piece: -rng.uniform(4, 8) for piece in sorted(pieces | set("abc▁"))}
    )
    codec = PieceCodec(model)
    reference = SentencePieceProcessor(model_proto=model)
    texts = [
        "".join(rng.choices("abc  xy", [5, 5, 5, 1, 1, 1, 1], k=30)) for _ in range(500)
    ]
    encoded = codec.encode(texts)
    assert encoded.to_pylist() == reference.encode(texts) and codec.decode(
        encoded
    ) == reference.decode(encoded.to_pylist())


def test_viterbi_emits_pieces_incrementally():
    consumed_chars, emit_offsets = [], []

    def stream_chars():
        for char in "abcdefgh":
            consumed_chars.append(char)
            yield char

    def emit(piece):
        emit_offsets.append(len(consumed_chars))
        return (len(piece),)

    scores = dict.fromkeys("abcdefgh", -3.0) | {"ab": -1.0, "bcd": -1.0, "ef": -1.0}
    assert StreamingViterbi(scores, -9.0, lambda *pair: True, emit).encode(
        stream_chars()
    ) == [1, 3, 2, 1, 1]
    assert emit_offsets == [4, 4, 6, 7, 8]


def test_viterbi_handles_non_converging_paths_and_cache_eviction(monkeypatch):
    monkeypatch.setattr(viterbi, "REMEMBERED_STEPS", 7)
    encoder = StreamingViterbi(
        {"a": -5.0, "aa": -1.0}, -9.0, lambda *pair: True, lambda piece: (len(piece),)
    )
    assert encoder.encode(["a" * 20_001, "?", "aaaa"]) == [1, *[2] * 10_000, 1, 2, 2]


def test_edge_case_rows_round_trip(spark, bpe):
    docs_df = documents(spark, [(1, text) for text in EDGE_CASE_TEXTS])
    rows = piece_codec.decode(
        piece_codec.encode(docs_df, SENTENCEPIECE_MODEL), SENTENCEPIECE_MODEL
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS)
    for row in rows:
        assert (row.ids, row.n_tokens, row.decoded) == (
            bpe[1].encode(row.text or ""),
            len(row.ids),
            row.text or "",
        )
    invalid_ids_df = spark.createDataFrame(
        [(None,), ([None, -1, 99_999],)], "ids array<int>"
    )
    assert [
        row.decoded
        for row in piece_codec.decode(invalid_ids_df, SENTENCEPIECE_MODEL).collect()
    ] == ["", bpe[1].decode([0] * 3)]
    assert (
        piece_codec.encode_verified(documents(spark, []), SENTENCEPIECE_MODEL).count()
        == 0
    )


def reference_token_counts(name: str, texts: list) -> list[int]:
    path, texts = str(tokenizer_file(name)), [text or "" for text in texts]
    if name.endswith(".model"):
        return [
            len(ids) for ids in SentencePieceProcessor(model_file=path).encode(texts)
        ]
    return [
        len(encoding)
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize(
    "name", [queries.BYTE_TOKENIZER, queries.PIECE_MODEL, "word_bpe_49k.json"]
)
def test_splitting_texts_preserves_token_counts(spark, name):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=12)) for _ in range(3000)),
    ]
    rows = count_tokens(
        documents(spark, [(1, text) for text in texts], 2), tokenizer_file(name), 5000
    ).collect()
    assert [row.n_tokens for row in rows] == reference_token_counts(
        name, [row.text for row in rows]
    )
    assert [row.n_bytes for row in rows] == [
        len((row.text or "").encode()) for row in rows
    ] and len(rows) == len(texts)


def test_count_tokens_with_empty_input_null_text_and_unsupported_format(spark):
    path = tokenizer_file(queries.BYTE_TOKENIZER)
    assert count_tokens(documents(spark, []), path).count() == 0
    assert count_tokens(documents(spark, {1: None}), path).select(
        "n_bytes", "n_tokens"
    ).collect() == [(0, 0)]
    with pytest.raises(ValueError, match="must end in"):
        count_tokens(documents(spark, []), "ranks.tiktoken")


def test_queries_match_reference_tokenizers(spark, tiny_dir, given_texts, bpe):
    counts = reference_token_counts(queries.BYTE_TOKENIZER, list(given_texts.values()))
    expected = [
        (doc_id, len(text.encode()), n, n > 1024)
        for (doc_id, text), n in zip(given_texts.items(), counts)
    ]
    assert sorted(queries.token_counts(spark, tiny_dir).collect()) == expected
    encoded = sorted(
        queries.piece_ids(spark, tiny_dir)
        .select("doc_id", "ids", "round_trip")
        .collect()
    )
    assert encoded == [
        (doc_id, bpe[1].encode(text), True) for doc_id, text in given_texts.items()
    ]
