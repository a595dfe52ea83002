"""Stream VByte codec (Lemire, Kurz and Rupp 2018): integers take one to four bytes, with lengths stored separately.

Each control byte holds the lengths of four values, two bits each, least significant bits first. The decoder uses it
to index 256-row lookup tables, which give the offsets of all four values without reading any data bytes.
"""

import numpy as np

_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_GROUP_BYTES = _LENGTHS.sum(axis=1)
_OFFSETS_FROM_GROUP_END = np.cumsum(_LENGTHS, axis=1) - _LENGTHS - _GROUP_BYTES[:, None]
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype(np.uint32)
_STORED_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def count_control_bytes(count: int) -> int:
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit ``values``, zero-padded to a multiple of four, as control bytes and data bytes."""
    groups = np.zeros((count_control_bytes(len(values)), 4), "<u4")
    groups.ravel()[: len(values)] = values
    length_codes = (
        (groups > 0xFF).astype(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    )
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    return control, groups.view(np.uint8).ravel().compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` values by reading four bytes at each offset and masking to the encoded length."""
    group_ends = np.cumsum(_GROUP_BYTES.take(control))
    if len(control) != count_control_bytes(count) or len(data) != group_ends[-1:].sum():
        raise ValueError("the control bytes do not match the data")
    uint32_view = np.ndarray(
        len(data), "<u4", np.concatenate((data, np.zeros(3, np.uint8))), strides=1
    )
    offsets = group_ends[:, None] + _OFFSETS_FROM_GROUP_END.take(control, axis=0)
    return (uint32_view.take(offsets) & _MASKS.take(control, axis=0)).ravel()[:count]
