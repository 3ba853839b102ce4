"""Golomb-Rice coding of sorted, distinct integers.

A gap between neighbours is written as a quotient in unary and a remainder of
``k`` bits, with 2**k near the mean gap: about log2(mean gap) + 1.5 bits each.
"""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> bytes:
    """Code sorted distinct uint64 values below 2**56."""
    n = len(values)
    if n == 0:
        return b""
    gaps = np.diff(values.astype(np.int64), prepend=-1) - 1
    k = max(0, int(np.log2(max(1.0, 0.69 * gaps.mean()))))
    ends = np.cumsum((gaps >> k) + 1)
    unary = np.zeros(int(ends[-1]), np.uint8)
    unary[ends - 1] = 1
    rest = ((gaps[:, None] >> np.arange(k)) & 1).astype(np.uint8)
    head = np.array([n, len(unary), k], "<i8").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rest.ravel()).tobytes()


def decode(code: bytes) -> np.ndarray:
    if not code:
        return np.empty(0, np.int64)
    n, length, k = np.frombuffer(code, "<i8", 3)
    body = np.frombuffer(code, np.uint8, offset=24)
    cut = (length + 7) // 8
    ends = np.flatnonzero(np.unpackbits(body[:cut], count=length)) + 1
    quotients = np.diff(ends, prepend=0) - 1
    rest = np.unpackbits(body[cut:], count=n * k).reshape(n, k).astype(np.int64)
    gaps = (quotients << k) + (rest << np.arange(k)).sum(axis=1)
    return np.cumsum(gaps + 1) - 1
