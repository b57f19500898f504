"""Compact binary encoding of non-negative integer arrays, to reduce shuffle size."""

import numpy as np
import zstandard


def pack(numbers: np.ndarray) -> bytes:
    """Compress each byte plane separately, since low-order bytes look random and high-order bytes are mostly zero."""
    byte_matrix = np.ascontiguousarray(numbers, "<u8").view(np.uint8).reshape(-1, 8)
    byte_width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    compressor = zstandard.ZstdCompressor(level=1)
    return bytes([byte_width]) + b"".join(
        compressor.compress(byte_matrix[:, i].tobytes()) for i in range(byte_width)
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of :func:`pack` into an array of unsigned 64-bit integers."""
    decompressed = (
        zstandard.ZstdDecompressor()
        .decompressobj(read_across_frames=True)
        .decompress(packed[1:])
    )
    planes = np.frombuffer(decompressed, np.uint8).reshape(packed[0], -1)
    byte_matrix = np.zeros((planes.shape[1], 8), np.uint8)
    for i, plane in enumerate(planes):
        byte_matrix[:, i] = plane
    return byte_matrix.view("<u8").ravel()
