"""Compact binary forms of integer and word lists, for columns that travel through a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

ZSTD = pa.Codec("zstd", compression_level=3)
HEADER = 8


def pack_bytes(data: bytes) -> bytes:
    """Compressed bytes behind their original length."""
    return len(data).to_bytes(HEADER, "little") + ZSTD.compress(data, asbytes=True)


def unpack_bytes(blob: bytes) -> bytes:
    size = int.from_bytes(blob[:HEADER], "little")
    return ZSTD.decompress(blob[HEADER:], decompressed_size=size, asbytes=True) if size else b""


def pack_ints(values: np.ndarray) -> bytes:
    """Unsigned 32-bit integers, the four byte planes apart so that small numbers compress well."""
    return pack_bytes(np.ascontiguousarray(values, "<u4").view("u1").reshape(-1, 4).T.tobytes())


def unpack_ints(blob: bytes) -> np.ndarray:
    planes = np.frombuffer(unpack_bytes(blob), "u1").reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def pack_words(words: list[str]) -> tuple[bytes, bytes]:
    """The character counts and the joined text of a word list."""
    return pack_ints(np.fromiter(map(len, words), "u4", len(words))), pack_bytes("".join(words).encode())


def unpack_words(sizes: bytes, joined: bytes) -> list[str]:
    text = unpack_bytes(joined).decode()
    ends = np.cumsum(unpack_ints(sizes), dtype="i8").tolist()
    return [text[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every span, one span after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
