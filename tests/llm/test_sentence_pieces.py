"""Tests that streaming Viterbi encoding matches the sentencepiece library and round-trips through decoding."""

import itertools
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from emberfit.llm import jobs, viterbi
from emberfit.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from emberfit.llm.vocabularies import tokenizer_path
from emberfit.sources.tables import literal_table
from tests.comparing import assert_same_rows
from tests.llm import made_up


def make_unigram_model(kind_of_last: int = 1) -> bytes:
    """Serialize a small synthetic unigram model as protobuf. Its scores sum without floating-point error."""

    def encode_field(field_number: int, content: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(content)]) + content

    scores = {"<unk>": 0, "▁": -3, "a": -2.5, "b": -2.25}
    scores |= {"aa": -3, "ab": -4, "▁a": -4.5, "bab": -5, "a▁b": -6, "abba": -9}
    piece_types = [2, *[1] * (len(scores) - 2), kind_of_last]
    pieces = [
        encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )
        for (text, score), piece_type in zip(scores.items(), piece_types)
    ]
    return b"".join(pieces)


@pytest.fixture(scope="module")
def model_path() -> str:
    return tokenizer_path(jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def codec(model_path) -> PieceCodec:
    return PieceCodec(Path(model_path).read_bytes())


@settings(max_examples=200)
@given(
    st.lists(
        st.text() | st.text(" ▁\n.=-*aeht’é日") | st.just(" " * 41),
        min_size=1,
        max_size=4,
    )
)
def test_bpe_encoding_matches_sentencepiece(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


@given(
    st.lists(
        st.lists(st.integers(0, 130) | st.integers(259, 31_999)), min_size=1, max_size=4
    )
)
def test_decoding_matches_sentencepiece(codec, library, id_lists):
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) or "" for ids in id_lists]


@given(st.lists(st.text("ab ?!"), min_size=1, max_size=4))
def test_unigram_encoding_matches_sentencepiece(texts):
    processor = SentencePieceProcessor(model_proto=make_unigram_model())
    assert PieceCodec(make_unigram_model()).encode(pa.array(texts)).to_pylist() == [
        processor.encode(text) for text in texts
    ]


def test_encodes_non_converging_paths_with_small_cache(monkeypatch):
    monkeypatch.setattr(viterbi, "_REMEMBERED_STEPS", 50)
    texts = ["b" + "a" * 5001, "a" * 5000 + "b"]
    expected = SentencePieceProcessor(model_proto=make_unigram_model()).encode(texts)
    assert (
        PieceCodec(make_unigram_model()).encode(pa.array(texts)).to_pylist() == expected
    )


def test_emits_ids_incrementally_with_bounded_window(model_path, library):
    model = viterbi.PieceModel(Path(model_path).read_bytes())
    text = made_up.generate_text(400, 0).replace(" ", "")
    window, max_piece_length = viterbi.INITIAL_WINDOW, max(map(len, model.ids))
    for character in text + "=" * 200:
        window, _ = viterbi.advance(model, window, character)
        assert all(
            len(unread) < max_piece_length and len(pending) < max_piece_length
            for unread, _, pending in window
        )
    id_stream = viterbi.Segmenter(model).segment(itertools.cycle("▁" + text))
    assert list(itertools.islice(id_stream, 100)) == library.encode(text)[:100]


def test_rejects_models_with_user_defined_pieces():
    with pytest.raises(ValueError, match="custom"):
        viterbi.PieceModel(make_unigram_model(kind_of_last=4))


def test_edge_case_rows_round_trip(docs, rows, model_path, library):
    encoded_df = encode_pieces(docs, model_path, verify=True)
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert_same_rows(
        encoded_df, [(doc_id, ids, len(ids), True) for doc_id, ids in expected]
    )
    assert_same_rows(
        decode_pieces(encoded_df, model_path),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_flags_lossy_encoding_and_replaces_invalid_ids(spark, model_path, library):
    lossy_df = encode_pieces(
        made_up.make_documents_df(spark, [(1, "a▁b")]), model_path, verify=True
    )
    assert not lossy_df.first().round_trip
    id_rows = [
        (1, None),
        (2, []),
        (3, [None]),
        (4, [-1]),
        (5, [10**6]),
        (6, [library.piece_to_id("<0xC3>")]),
    ]
    decoded_df = decode_pieces(
        literal_table(spark, id_rows, "doc_id bigint, ids array<int>"), model_path
    )
    assert_same_rows(
        decoded_df,
        enumerate(["", "", *[library.decode([library.unk_id()])] * 3, "�"], 1),
    )


def test_job_on_sample_data(spark, sample_dir, sample_rows, library):
    expected = [(doc_id, library.encode(text), True) for doc_id, text in sample_rows]
    assert_same_rows(
        jobs.encode_documents(spark, sample_dir).drop("n_tokens"), expected
    )
