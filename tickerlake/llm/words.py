"""Words of texts as 64-bit hashes, computed for a whole Arrow batch at once.

A word is a maximal run of UTF-8 bytes other than the space and the control
characters tab to carriage return; the letters A-Z count as a-z. Words are
only ever compared, so the operators that count or match them carry 8-byte
hashes instead of strings.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

SPACES = b" \t\n\v\f\r"
BLOCK_BYTES = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix64 generator)."""
    x = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257))
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[list(SPACES)] = 0
    return values


BYTE_VALUES, CASED_VALUES = _byte_values(True), _byte_values(False)
# 0: space, 1: ASCII punctuation and other controls, 2: letters, digits and everything beyond ASCII.
BYTE_KINDS = np.array([0 if b in SPACES else 2 if b > 127 or chr(b).isalnum() else 1 for b in range(256)], np.uint8)


def _hash_block(block: np.ndarray, apart: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of a block that cuts no word."""
    values = (CASED_VALUES if apart else BYTE_VALUES)[block]
    kinds = BYTE_KINDS[block] if apart else values != 0
    starts = np.flatnonzero((kinds != 0) & (kinds != np.concatenate(([0], kinds[:-1]))))
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(block)))
    place = np.arange(starts[0], len(block)) - np.repeat(starts, lengths)
    factors = mix(np.arange(lengths.max()) + 1000) | np.uint64(1)
    return starts, mix(np.add.reduceat(values[starts[0] :] * factors[place], starts - starts[0]))


def hash_words(texts: Iterable[str | None], apart: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, in order, and where each text's words begin.

    The words of text i are hashes[bounds[i]:bounds[i + 1]]; a null text has none.
    apart: keep upper and lower case apart, and cut words from the punctuation around them.
    """
    encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    breaks = np.flatnonzero(BYTE_VALUES[data] == 0)
    starts, hashes, at = [], [], 0
    while at < len(data):
        upto = np.searchsorted(breaks, at + BLOCK_BYTES)
        end = int(breaks[min(upto, len(breaks) - 1)]) + 1
        found, values = _hash_block(data[at:end], apart)
        starts.append(found + at)
        hashes.append(values)
        at = end
    if not starts:
        return np.zeros(0, np.uint64), np.zeros(len(text_starts), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), text_starts)


def shingle_sets(texts: Iterable[str | None], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of `width` words.

    A text with fewer words gives its whole sequence as one run; one without words gives none.
    """
    words, bounds = hash_words(texts)
    factors = mix(np.arange(width) + 5000) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs += words[k : k + len(runs)] * factors[k]
    runs = mix(runs)
    sets = []
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        count = end - begin
        if count >= width:
            sets.append(np.unique(runs[begin : end - width + 1]))
        elif count:
            sets.append(mix((words[begin:end] * factors[:count]).sum(keepdims=True) + np.uint64(count)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
