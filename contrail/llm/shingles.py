"""Sets of hashed word shingles."""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash

ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * ODD[1]
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all ``width``-word shingles; A-Z is lower-cased."""
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - width + 1
    total = single[:count]
    for i in range(1, width):
        total = mixed(total * ODD[0]) + single[i:i + count]
    return np.unique(mixed(total))


def set_digest(own: np.ndarray) -> bytes:
    """Sixteen bytes that stand for a set."""
    return hashlib.blake2b(own, digest_size=16).digest()
