"""Compress a task's arrays into single binary values to reduce storage and shuffle size."""

import numpy as np
import pyarrow as pa
import zstandard

from namesieve.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
)

_COMPRESSION_LEVEL = 1
_BYTES_PER_NUMBER = 4


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress unsigned 32-bit integers. Small values take less than one byte each."""
    byte_planes = (
        np.asarray(numbers)
        .astype("<u4")
        .view(np.uint8)
        .reshape(-1, _BYTES_PER_NUMBER)
        .T
    )
    return zstandard.compress(byte_planes.tobytes(), _COMPRESSION_LEVEL)


def unpack_numbers(packed: bytes) -> np.ndarray:
    """Decompress the output of `pack_numbers`."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        _BYTES_PER_NUMBER, -1
    )
    return np.column_stack(byte_planes).view("<u4").ravel()


def pack_strings(values: pa.Array) -> bytes:
    """Compress a binary array, which must not contain nulls."""
    offsets, data = flatten_binary_array(values)
    packed_lengths = pack_numbers(np.diff(offsets))
    return (
        len(packed_lengths).to_bytes(_BYTES_PER_NUMBER)
        + packed_lengths
        + zstandard.compress(data.tobytes(), _COMPRESSION_LEVEL)
    )


def unpack_strings(packed: bytes) -> pa.BinaryArray:
    """Decompress the output of `pack_strings`."""
    data_start = _BYTES_PER_NUMBER + int.from_bytes(packed[:_BYTES_PER_NUMBER])
    data = np.frombuffer(zstandard.decompress(packed[data_start:]), np.uint8)
    return build_binary_array(
        lengths_to_offsets(unpack_numbers(packed[_BYTES_PER_NUMBER:data_start])), data
    )
