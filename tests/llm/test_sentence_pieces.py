"""Per-text parity tests against the SentencePiece library. The small vocabularies are synthetic."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from bayledger.llm import queries
from bayledger.llm.piece_model import BpeModel
from bayledger.llm.sentence_pieces import (
    SentencePieceCodec,
    BroadcastSentencePieceCodec,
    encode_documents,
)
from bayledger.llm.tokens import get_tokenizer_path
from tests.builders import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    inject_task_failures,
    get_executed_plan,
    random_text,
)

TEXT_FRAGMENTS = [
    *"ab1.,”é世😀𝔘▁ \n\t\r\x00\xa0́�",
    "the",
    "ing",
    " " * 9,
    "</s>",
    "<0x41>",
    "==",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
    min_size=1,
)


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def codec(path) -> SentencePieceCodec:
    return SentencePieceCodec(path)


def write_model_file(
    output_dir, scores: dict[str, float], user_defined: tuple = (), model_type: int = 2
):
    """Write a hand-encoded model protobuf without byte-fallback pieces and return its path."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        encode_piece("<s>", 0, 3),
        encode_piece("</s>", 0, 3),
    ]
    pieces += [encode_piece(text, 0, 4) for text in user_defined]
    pieces += [encode_piece(text, score, 1) for text, score in scores.items()]
    (output_dir / "small.model").write_bytes(
        b"".join(pieces) + encode_field(2, bytes([0x18, model_type]))
    )
    return str(output_dir / "small.model")


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(texts=TEXTS_STRATEGY)
def test_token_ids_and_decoded_texts_match_library(codec, library, texts):
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == library.encode(texts, add_eos=True)
    assert codec.decode(encoded).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


@pytest.mark.parametrize(
    ("add_begin", "add_end"), [(False, False), (True, False), (True, True)]
)
def test_handles_ties_user_symbols_consecutive_unknowns_and_cross_word_pieces(
    tmp_path, add_begin, add_end
):
    merges = {"aa": -1, "ab": -1, "ba": -1, "aab": 0, "c▁": -3, "c▁a": -2}
    model_path = write_model_file(
        tmp_path, dict.fromkeys("abc▁", -9) | merges, user_defined=("<x>", "<x>a")
    )
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*"aaabc  ?é<", "<x>"], k=rng.randrange(20)))
        for _ in range(2000)
    ]

    encoded = SentencePieceCodec(
        model_path, add_begin, add_end, check_whole_texts=True
    ).encode(pa.array(texts))

    reference = SentencePieceProcessor(model_file=model_path)
    assert encoded.to_pylist() == reference.encode(
        texts, add_bos=add_begin, add_eos=add_end
    )


def test_raises_on_mismatch_with_library(path, monkeypatch):
    monkeypatch.setattr(BpeModel, "merge", lambda self, text: list(text))
    with pytest.raises(ValueError, match="'▁the' differently"):
        SentencePieceCodec(path).encode(pa.array(["the"]))


def test_rejects_unigram_model(tmp_path):
    with pytest.raises(ValueError, match="merge type"):
        SentencePieceCodec(write_model_file(tmp_path, {"a": -1}, model_type=1))


def test_edge_case_duplicate_and_very_long_rows_round_trip(spark, path, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        random_text(random.Random(1), 300_000),
        "a" * 100_001,
    ]
    docs = documents(spark, texts, ids=[None] + [1] * (len(texts) - 1))
    broadcast_codec = BroadcastSentencePieceCodec(spark, SentencePieceCodec(path))

    encoded_df = encode_documents(inject_task_failures(docs), broadcast_codec)
    result_df = encoded_df.select("ids", broadcast_codec.decode(col("ids")))

    expected = [
        (library.encode(text or "", add_eos=True), text or "") for text in texts
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    assert "Exchange" not in get_executed_plan(result_df)
    assert encode_documents(documents(spark, []), broadcast_codec).collect() == []


def test_null_lists_and_null_ids_decode_to_empty_strings(codec, library):
    token_ids = pa.array(
        [None, [], [None, *library.encode("so")]], pa.list_(pa.int32())
    )
    assert codec.decode(token_ids).to_pylist() == ["", "", "so"]


def test_sample_document_digests_match_library(spark, data_dir, library):
    def compute_digests(text: str | None) -> tuple:
        ids = library.encode(text or "", add_eos=True)
        hash_inputs = " ".join(map(str, ids)), library.decode(ids)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest() for part in hash_inputs
        )

    docs = collect_sorted_rows(
        queries.read(spark, data_dir, "documents"), "doc_id", "text"
    )
    result_df = queries.sentence_piece_digests(spark, data_dir)
    assert get_executed_plan(result_df).count("in_slices") == 1
    assert collect_sorted_rows(result_df) == [
        (doc_id, *compute_digests(text)) for doc_id, text in docs
    ]
