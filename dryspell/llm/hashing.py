"""Hashes of words and of runs of words, for many texts at once in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C55)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE = np.random.default_rng(20).integers(1 << 62, 1 << 63, 256).astype(np.uint64)

#: Bytes between words: the six white-space characters of ASCII.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

#: Texts are hashed together up to about this many bytes, so that arrays stay small.
CHUNK = 1 << 17

_powers = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        size = max(n, 2 * CHUNK)
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if size <= 16 * CHUNK:
            _powers[int(base)] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def running(values: np.ndarray) -> np.ndarray:
    """Sums from which ``run_hash`` takes the hash of any run of ``values``."""
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * _power(_BASE, len(values)), dtype=np.uint64)))


def run_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run from ``starts`` up to ``ends``; equal runs have equal hashes wherever they are."""
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts])


def word_bounds(texts: list[bytes], between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts' bytes as one array, where words start and end in it, and each text's first word.

    The last has one entry more than there are texts. ``between`` marks the
    bytes that separate words; it must hold the space.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    apart = between[data]
    edges = np.flatnonzero(apart[1:] != apart[:-1]) + 1
    if not apart[0]:
        edges = np.concatenate((np.zeros(1, edges.dtype), edges))
    starts, ends = edges[0::2], edges[1::2]
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return data, starts, ends, np.searchsorted(starts, begins)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts, and each text's first word (one entry more than texts)."""
    data, starts, ends, first = word_bounds(texts)
    return run_hash(running(_BYTE[data]), starts, ends), first


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``run_hash`` takes the hash of any run of bytes."""
    return running(_BYTE[data])


def chunks(texts: Iterable[bytes], most: int = CHUNK) -> Iterator[list[bytes]]:
    """Cut a column of texts into lists of about ``most`` bytes; a longer text stands alone."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > most:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text) + 1
    if held:
        yield held
