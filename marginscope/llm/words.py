"""Words as runs of visible ASCII-separated characters, and hashes of their sequences."""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15


def split_words(text: str | None) -> list[bytes]:
    """The words between ASCII white space, in UTF-8; a null text has none."""
    return (text or "").encode().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word, the same in every process."""
    import xxhash

    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), dtype=np.uint64)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every window of ``width`` consecutive words, by its first word."""
    if len(hashes) < width:
        return np.empty(0, np.uint64)
    # Windows of 1, 2, 4, ... words; those that ``width`` is the sum of are put together.
    windows, size, found, done = hashes, 1, None, 0
    while True:
        if width & size:
            if found is None:
                found = windows
            else:
                rest = len(windows) - done
                found = _joined(found[:rest], windows[done:], size)
            done += size
        if done == width:
            return found
        windows = _joined(windows[: len(windows) - size], windows[size:], size)
        size *= 2


def _joined(first: np.ndarray, second: np.ndarray, size: int) -> np.ndarray:
    factor = np.uint64(pow(_FACTOR, size, 2**64))
    count = min(len(first), len(second))
    return first[:count] * factor + second[:count]


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` words a window covers that begins where ``starts`` is true."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, np.flatnonzero(starts), 1)
    np.add.at(edges, np.flatnonzero(starts) + width, -1)
    return np.cumsum(edges)[:size] > 0


def repeated_words(hashes: np.ndarray, width: int) -> int:
    """Words in windows of ``width`` words that occur twice or more, the first time included."""
    windows = window_hashes(hashes, width)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return int(covered(twice, width, len(hashes)).sum())
