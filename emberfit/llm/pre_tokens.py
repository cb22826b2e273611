"""Byte-level BPE in two stages: splitting text into pre-tokens, then encoding each pre-token.

Tokens never cross pre-token boundaries, and a corpus has few distinct pre-tokens, which the tokenizers library encodes.
Pre-tokenization is vectorized here over a whole column, following the library's regex and character classes.
"""

import itertools
import json
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from emberfit.llm import arrays

_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)

_STANDARD_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}

# Contraction suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _byte_alphabet() -> dict[int, int]:
    """Map space and unprintable bytes to their vocabulary code points, starting at U+0100. Others match Latin-1."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {byte: 0x100 + i for i, byte in enumerate(remapped_bytes)}


class ByteLevelBpe:
    """A GPT-2-style tokenizer loaded from serialized JSON."""

    def __init__(self, serialized: bytes):
        config = json.loads(serialized)
        pre_tokenizer_config = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or not _STANDARD_PRE_TOKENIZER.items() <= pre_tokenizer_config.items()
            or any(
                token["single_word"] or token["lstrip"] or token["rstrip"]
                for token in added_tokens
            )
        ):
            raise ValueError(
                "supported is byte-level BPE with the standard pattern and without normalising"
            )
        self._tokenizer = Tokenizer.from_buffer(serialized)
        self._model = self._tokenizer.model
        self._alphabet = _byte_alphabet()
        self._special_ids = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        self._ascii_kinds = self._kinds_of(np.arange(128)).tobytes() * 2
        self._encoder = arrays.CachedRunEncoder(self.pieces)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify each code point by finding the probe character that the library keeps in the same pre-token."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for cp in np.unique(code_points[self._kinds[code_points] == _UNSEEN]):
            probes = zip("a1!", (_LETTER, _NUMBER, _OTHER))
            self._kinds[cp] = next(
                (
                    kind
                    for probe, kind in probes
                    if len(pre_tokenize(probe + chr(cp))) == 1
                ),
                _SPACE,
            )
        return self._kinds[code_points]

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        kinds = np.frombuffer(bytearray(data).translate(self._ascii_kinds), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        kinds[non_ascii] = self._kinds_of(code_points).repeat(
            2 + (code_points >= 0x800) + (code_points >= 0x10000)
        )
        return kinds

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat binary array of pre-tokens and per-text offsets. Each special token is a single pre-token."""
        data, offsets = arrays.flat_bytes(texts)
        text_spans = itertools.pairwise(offsets.tolist())
        special_spans = [
            match.span()
            for start, end in text_spans
            for match in self._special.finditer(data, start, end)
        ]
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[np.array(special_spans, int)] = (
            True
        )

        kinds = self._byte_kinds(data)
        transitions = kinds[1:] != kinds[:-1]
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= transitions

        # Split off the last character of a whitespace run. If it is an ASCII space, attach it to the next pre-token.
        last_whitespace = np.flatnonzero(
            transitions & (kinds[:-1] == _SPACE) & ~is_hard_boundary[1:-1]
        )
        is_space = data[last_whitespace] == 0x20
        (
            is_boundary[last_whitespace[is_space] + 1],
            is_boundary[last_whitespace[is_space]],
        ) = (False, True)
        last_whitespace = last_whitespace[~is_space]
        while (is_continuation := data[last_whitespace] >> 6 == 0b10).any():
            last_whitespace -= is_continuation
        is_boundary[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for distance, letter in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + distance]]
                matches = matches[data[matches + distance] == letter]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )

        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        boundaries = np.flatnonzero(is_boundary)
        return arrays.binary_column(data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def pieces(self, pre_token: bytes) -> list[int]:
        """Return the library's token ids for a single pre-token."""
        if pre_token in self._special_ids:
            return [self._special_ids[pre_token]]
        return [
            token.id
            for token in self._model.tokenize(
                pre_token.decode("latin-1").translate(self._alphabet)
            )
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        return self._encoder.encode(*self.split(texts))
