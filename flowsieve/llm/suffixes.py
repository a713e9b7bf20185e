"""The steps of suffix sorting that run inside a task."""

import numpy as np

from flowsieve.llm.batches import find_equal_runs, lengths_to_offsets

# The bytes that fit one machine word, and so are compared in one step.
GRAM_BYTES = 8

# An odd number with well-mixed bits: 2 ** 64 over the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
POSITION_MASK = np.uint64(2**32 - 1)


def find_anchored_runs(
    text: bytes, depth: int, reach: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the suffixes that have `depth` bytes into runs: their starts, lengths and anchors.

    A suffix's anchor is the place, at most `reach` bytes into it, whose gram has the lowest hash.
    That depends on the suffix's first `depth` bytes alone, so suffixes that agree in those choose
    alike. Neighbouring suffixes mostly share their anchor, which makes the runs long.
    """
    n_places = len(text) - depth + 1 + reach
    lowest = _grams(text)[:n_places] * HASH_MULTIPLIER & ~POSITION_MASK | np.arange(
        n_places, dtype=np.uint64
    )
    covered = 1
    while covered <= reach:
        step = min(covered, reach + 1 - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered += step
    starts, lengths = find_equal_runs(lowest)
    return starts, lengths, lowest[starts] & POSITION_MASK


def find_duplicate_suffixes(texts: list[bytes], depth: int) -> np.ndarray:
    """The places, in the texts laid end to end, whose next `depth` bytes start at another too.

    This is bucket-pointer refinement. Suffixes are sorted into buckets by their first gram, and
    each gets a pointer to its bucket. Suffixes that agree in n bytes are then sorted by the pointer
    of the suffix n bytes later. Each pass reads the pointers that the last one refined, so the
    sorted depth doubles. A suffix is finished once it is alone in its bucket or its text ends.
    """
    data = b"".join(texts)
    lengths = list(map(len, texts))
    room = (
        np.repeat(lengths_to_offsets(lengths)[1:], lengths) - np.arange(len(data))
    ).astype(np.int32)
    sorted_depth = GRAM_BYTES
    suffixes = np.flatnonzero(room >= sorted_depth)
    suffixes, buckets = _find_shared_buckets(suffixes, _grams(data)[suffixes])
    while sorted_depth < depth:
        # Finished suffixes point to 0, and a suffix that runs into one is finished too.
        pointers = np.zeros(len(data), np.int32)
        pointers[suffixes] = buckets
        offset = min(sorted_depth, depth - sorted_depth)
        sorted_depth += offset
        own, later = pointers[:-offset], pointers[offset:]
        suffixes = np.flatnonzero(
            (own > 0) & (later > 0) & (room[:-offset] >= sorted_depth)
        )
        keys = own[suffixes].astype(np.int64) << 32 | later[suffixes]
        suffixes, buckets = _find_shared_buckets(suffixes, keys)
    return suffixes


def _grams(data: bytes) -> np.ndarray:
    """The gram at each place, as overlapping views of the bytes."""
    return np.ndarray(max(len(data) - GRAM_BYTES + 1, 0), "<u8", data, strides=(1,))


def _find_shared_buckets(
    suffixes: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by key. Gives those that share theirs, with their buckets' numbers from 1."""
    order = np.argsort(keys)
    keys = keys[order]
    opens = np.ones(len(keys) + 1, bool)
    opens[1:-1] = keys[1:] != keys[:-1]
    shared = ~(opens[:-1] & opens[1:])
    return suffixes[order[shared]], np.cumsum(opens[:-1][shared], dtype=np.int32)
