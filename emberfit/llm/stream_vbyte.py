"""Stream VByte (Lemire, Kurz and Rupp, 2018) for lists of unsigned 32-bit integers.

Each value takes one to four little-endian data bytes. The lengths of four values are packed into one control byte, two
bits each starting from the least significant, and control bytes are stored in a separate stream. Each list is
zero-padded to a multiple of four values, so lists can be extracted and concatenated without decoding.
"""

import numpy as np

from emberfit.llm.arrays import lengths_to_offsets, concat_ranges

# Lookup tables by control byte: which of the 16 bytes of its four values are stored, and how many.
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)
_DATA_BYTES = _LENGTHS.sum(axis=1)


def control_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the control stream offsets for lists whose lengths are given by ``counts``."""
    return lengths_to_offsets((counts + 3) // 4)


def encode(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode the lists and return the control stream, the data stream and the lists' offsets in the data stream."""
    padded = np.insert(values.astype("<u4"), np.cumsum(counts).repeat(-counts % 4), 0)
    length_codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    data = padded.view(np.uint8).compress(_BYTE_MASKS.take(control, axis=0).ravel())
    return (
        control,
        data,
        lengths_to_offsets(_DATA_BYTES[control])[control_offsets(counts)],
    )


def decode(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Decode lists of lengths ``counts`` into a flat array, using one table lookup per control byte."""
    padded = np.zeros(16 * len(control), np.uint8)
    padded[np.flatnonzero(_BYTE_MASKS.take(control, axis=0))] = data
    return np.delete(
        padded.view("<u4"),
        concat_ranges(4 * control_offsets(counts)[:-1] + counts, -counts % 4),
    )
