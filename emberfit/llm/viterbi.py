"""Streaming Viterbi segmentation over a SentencePiece vocabulary.

The search keeps one path per boundary where a piece could still be extended, so the window never exceeds the length
of the longest piece. The common prefix of those paths is final and is committed immediately.

For a unigram model, a path's score is the sum of its piece scores. BPE scores are merge priorities, so summing them is
meaningless. Instead, the BPE encoding is the unique path on which every adjacent pair of pieces re-encodes to the same
pair. A transition scores zero if that holds and negative infinity otherwise, so the best path is the BPE encoding.
"""

import itertools
import marshal
import math
import struct
from collections.abc import Iterable, Iterator

# Field numbers and enum values from the SentencePiece model format.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _UNKNOWN_SURFACE = 3, 24, 44
_ADD_LEADING_SPACE = 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = range(1, 7)

# The space marker used in normalised text and pieces.
SPACE = "▁"

_UNKNOWN_PENALTY = 10.0
_REMEMBERED_STEPS = 200_000
_MAX_INLINE_PATH_LENGTH = 64


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = 0
        for shift in itertools.count(0, 7):
            byte, offset = message[offset], offset + 1
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            offset += size
            yield field_number, message[offset - size : offset]


class PieceModel:
    """The vocabulary and transition scores of a serialized unigram or BPE model."""

    def __init__(self, serialized: bytes):
        fields = list(_iter_protobuf_fields(serialized))
        trainer_spec = dict(_iter_protobuf_fields(dict(fields).get(_TRAINER, b"")))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        kinds = [entry.get(_PIECE_KIND, _NORMAL) for entry in entries]
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or {_USER_DEFINED, _UNUSED} & set(kinds)
            or trainer_spec.get(_SPACE_AS_SUFFIX)
        ):
            raise ValueError(
                "supported are unigram and BPE models with leading spaces and no custom or unused pieces"
            )

        texts = [entry[_PIECE_TEXT].decode() for entry in entries]
        self._is_bpe = model_type == _BPE
        self._scores = [
            struct.unpack("<f", entry.get(_PIECE_SCORE, bytes(4)))[0]
            for entry in entries
        ]
        self._texts = [
            text if kind == _NORMAL else "" for text, kind in zip(texts, kinds)
        ]
        self._byte_ids = {
            int(texts[piece_id][1:-1], 16): piece_id
            for piece_id, kind in enumerate(kinds)
            if kind == _BYTE
        }
        self.ids = {text: piece_id for piece_id, text in enumerate(self._texts) if text}
        self.unfinished = {
            text[:end] for text in self.ids for end in range(1, len(text))
        }
        self.unknown_id = kinds.index(_UNKNOWN)
        self.unknown_score = (
            0.0 if self._is_bpe else min(self._scores) - _UNKNOWN_PENALTY
        )
        self._junctions: dict[int, bool] = {}
        self._unknown_surface = trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        self._adds_space = dict(
            _iter_protobuf_fields(dict(fields).get(_NORMALIZER, b""))
        ).get(_ADD_LEADING_SPACE, True)

    def surfaces(self, opening: bool) -> list[bytes]:
        """Return the decoded bytes of each id, empty for control pieces. ``opening`` strips the dummy prefix space."""
        dummy_prefix = SPACE if opening and self._adds_space else ""
        special_surfaces = {
            piece_id: bytes([byte]) for byte, piece_id in self._byte_ids.items()
        }
        special_surfaces[self.unknown_id] = self._unknown_surface
        normal_surfaces = (
            text.removeprefix(dummy_prefix).replace(SPACE, " ").encode()
            for text in self._texts
        )
        return [
            special_surfaces.get(piece_id, surface)
            for piece_id, surface in enumerate(normal_surfaces)
        ]

    def spell(self, character: str) -> tuple[int, ...]:
        """Encode an out-of-vocabulary character with byte fallback if the model supports it, else as the unknown id."""
        return (
            tuple(self._byte_ids[byte] for byte in character.encode())
            if self._byte_ids
            else (self.unknown_id,)
        )

    def step_score(self, previous_id: int, piece_id: int) -> float:
        """Return the score of the transition from ``previous_id`` to ``piece_id``."""
        if not self._is_bpe:
            return self._scores[piece_id]
        cache_key = previous_id * len(self._texts) + piece_id
        if cache_key not in self._junctions:
            if len(self._junctions) >= _REMEMBERED_STEPS:
                self._junctions.clear()
            pair = self._texts[previous_id], self._texts[piece_id]
            self._junctions[cache_key] = self._merged("".join(pair)) == [
                text for text in pair if text
            ]
        return 0.0 if self._junctions[cache_key] else -math.inf

    def _merged(self, text: str) -> list[str]:
        symbols = list(text)
        while merges := [
            (-self._scores[piece_id], index)
            for index, (left, right) in enumerate(itertools.pairwise(symbols))
            if (piece_id := self.ids.get(left + right)) is not None
        ]:
            _, index = min(merges)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols


class _PendingPrefix:
    """A long uncommitted path prefix, held by reference to avoid copying it on every transition."""

    def __init__(self, ids: tuple):
        self.ids = ids


def _flatten_path(ids: tuple) -> tuple[int, ...]:
    suffixes = []
    while ids and isinstance(ids[0], _PendingPrefix):
        suffixes.append(ids[1:])
        ids = ids[0].ids
    return tuple(itertools.chain(ids, *reversed(suffixes))) if suffixes else ids


# One entry per active path: the text read since its boundary, its score, and its uncommitted ids.
Window = tuple[tuple[str, float, tuple], ...]
INITIAL_WINDOW: Window = (("", 0.0, ()),)


def advance(
    model: PieceModel, window: Window, character: str
) -> tuple[Window, tuple[int, ...]]:
    """Consume one character and return the next window and the newly committed ids (the common prefix of all paths)."""
    active_paths, best_score, best_ids = [], -math.inf, ()
    for text, score, ids in window:
        text += character
        if text in model.unfinished:
            active_paths.append((text, score, ids))
        if (piece_id := model.ids.get(text)) is not None:
            score += model.step_score(ids[-1] if ids else model.unknown_id, piece_id)
            if score > best_score:
                best_score, best_ids = score, (*ids, piece_id)
        elif text == character and score + model.unknown_score > best_score:
            best_score, best_ids = score + model.unknown_score, ids + model.spell(
                character
            )

    prefix_length = len(best_ids)
    for _, _, ids in active_paths:
        while ids[:prefix_length] != best_ids[:prefix_length]:
            prefix_length -= 1
    active_paths.append(("", best_score, best_ids))
    window = tuple(
        [
            (text, score - best_score, ids[prefix_length:])
            for text, score, ids in active_paths
        ]
    )
    if len(best_ids) - prefix_length > _MAX_INLINE_PATH_LENGTH:
        window = tuple(
            (text, score, ids and (_PendingPrefix(ids[:-1]), ids[-1]))
            for text, score, ids in window
        )
    return window, _flatten_path(best_ids[:prefix_length])


def _serialize_window(window: Window) -> Window | bytes:
    """Serialize a window to save memory, unless it has a pending prefix. Marshal v2 gives equal windows equal bytes."""
    try:
        return marshal.dumps(window, 2)
    except ValueError:
        return window


def _deserialize_window(serialized: Window | bytes) -> Window:
    return marshal.loads(serialized) if isinstance(serialized, bytes) else serialized


class Segmenter:
    """Viterbi search over character streams. Windows recur, so transitions are memoized in a bounded cache."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._states: dict[Window | bytes, dict] = {}
        self._n_steps = 0

    def _state(self, window: Window) -> dict:
        """Return a window's cached transitions keyed by character, with the serialized window under ``None``."""
        serialized = _serialize_window(window)
        return self._states.get(serialized) or self._states.setdefault(
            serialized, {None: serialized}
        )

    def _learn(self, state: dict, character: str) -> tuple[dict, tuple[int, ...]]:
        window, committed = advance(
            self._model, _deserialize_window(state[None]), character
        )
        self._n_steps += 1
        if self._n_steps % _REMEMBERED_STEPS == 0:
            while self._states:
                self._states.popitem()[1].clear()
        transition = state[character] = self._state(window), committed
        return transition

    def segment(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield the piece ids of normalised text as soon as each is final."""
        state = self._state(INITIAL_WINDOW)
        for character in characters:
            state, committed = state.get(character) or self._learn(state, character)
            if committed:
                yield from committed
        yield from _flatten_path(_deserialize_window(state[None])[-1][2])
