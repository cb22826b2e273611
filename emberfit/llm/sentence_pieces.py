"""Encode documents to SentencePiece ids and decode them, without a shuffle.

Segmentation uses the streaming search in ``viterbi``. The sentencepiece library is only used to apply the model's
text normalisation rules.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from emberfit.llm import arrays, corpus
from emberfit.llm.viterbi import SPACE, PieceModel, Segmenter
from emberfit.llm.vocabularies import broadcast_tokenizer_file

_SLICE_BYTES = 1 << 18
_DECODE_BATCH_IDS = 1 << 17


def _delete_positions(
    ids: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.delete(ids, positions), offsets - np.searchsorted(positions, offsets)


class PieceCodec:
    """Encodes and decodes Arrow columns with a SentencePiece model."""

    def __init__(self, model_proto: bytes):
        self._rules = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        self._model = PieceModel(model_proto)
        segmenter = Segmenter(self._model)
        self._encoder = arrays.CachedRunEncoder(
            lambda run: segmenter.segment(run.decode())
        )
        self._pieces_span_words = any(
            SPACE in piece.lstrip(SPACE) for piece in self._model.ids
        )
        # Indexed by little-endian byte pair: true if the second byte starts a character and no piece contains the pair.
        self._never_joined = np.arange(1 << 16) >> 14 != 0b10
        vocab_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self._model.ids), np.uint8
        )
        self._never_joined[arrays.sliding_int_view(vocab_bytes, "<u2")] = False
        # The second half of the table holds the surface forms used at the start of a text.
        inner_surfaces = self._model.surfaces(opening=False)
        self._surfaces = pa.array(
            inner_surfaces + self._model.surfaces(opening=True), pa.large_binary()
        )
        self._is_spelled = np.array([bool(surface) for surface in inner_surfaces])

    def _runs(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise texts and split them at boundaries that no piece spans, where all Viterbi paths converge."""
        normalised = pa.array(
            [self._rules.normalize(text) for text in texts.to_pylist()],
            pa.large_string(),
        )
        data, offsets = arrays.flat_bytes(normalised)
        space = SPACE.encode()
        is_boundary = np.zeros(len(data) + 1, bool)
        if len(data) >= len(space):
            if not self._pieces_span_words:
                is_boundary[: -len(space)] = (
                    (data[:-2] == space[0])
                    & (data[1:-1] == space[1])
                    & (data[2:] == space[2])
                )
                is_boundary[len(space) :] &= ~is_boundary[: -len(space)]
            is_boundary[1:-1] |= self._never_joined[
                arrays.sliding_int_view(data, "<u2")
            ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.binary_column(data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        ids, offsets = self._encoder.encode(*self._runs(texts))
        ids = ids.view(np.int32)
        # Collapse consecutive unknown characters into a single id.
        unknown_positions = np.flatnonzero(ids == self._model.unknown_id)
        duplicate_positions = np.setdiff1d(
            unknown_positions[1:][np.diff(unknown_positions) == 1], offsets
        )
        return arrays.list_column(*_delete_positions(ids, offsets, duplicate_positions))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Null and out-of-vocabulary ids decode as the unknown piece."""
        ids = id_lists.flatten().fill_null(self._model.unknown_id).to_numpy()
        vocab_size = len(self._is_spelled)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._model.unknown_id)
        offsets = arrays.lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids, offsets = _delete_positions(
            ids, offsets, np.flatnonzero(~self._is_spelled[ids])
        )
        ids[offsets[offsets < len(ids)]] += vocab_size
        data, byte_offsets = arrays.flat_bytes(self._surfaces.take(ids))
        texts = arrays.binary_column(data, byte_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def encode_pieces(docs: DataFrame, model_path: str, verify: bool = False) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id``, ``ids`` (without BOS or EOS tokens) and ``n_tokens``.

    With ``verify``, the ids are decoded again and ``round_trip`` reports whether the result equals the text. It is
    false where the model's normalisation is lossy, such as for a literal "▁". Null or empty text has no ids.
    Rows are encoded independently, including duplicates and rows with a null id. Empty input returns no rows.
    """
    model = broadcast_tokenizer_file(docs.sparkSession, model_path)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in arrays.split_batches(batches, limit=_SLICE_BYTES):
            codec = codec or PieceCodec(model.value)
            ids = codec.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
            }
            if verify:
                columns["round_trip"] = pc.equal(codec.decode(ids), batch["text"])
            yield pa.record_batch(columns)

    schema = "doc_id bigint, ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return corpus.texts(docs).mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary ids decode as the unknown piece,
    and invalid UTF-8 bytes as U+FFFD.
    """
    model = broadcast_tokenizer_file(encoded.sparkSession, model_path)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in arrays.split_batches(batches, "ids", _DECODE_BATCH_IDS):
            codec = codec or PieceCodec(model.value)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    rows = encoded.select(
        corpus.id_column().alias("doc_id"), col("ids").cast("array<int>")
    )
    return rows.mapInArrow(decode, "doc_id bigint, text string")
