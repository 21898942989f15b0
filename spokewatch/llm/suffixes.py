"""NumPy kernels for suffix-array deduplication: anchor selection and repeat detection per block."""

from __future__ import annotations

import numpy as np

# Suffixes are initially bucketed by their leading q-gram.
QGRAM_BYTES = 5
# Two bucket pointers and a position are packed into a 63-bit sort key, which limits the block size.
POSITION_BITS = 21
MAX_BLOCK_BYTES = 2**POSITION_BITS

# Anchors are ranked by a 16-bit hash of this many bytes, packed with a 16-bit position.
ANCHOR_BYTES = 8
MAX_ANCHOR_BLOCK_BYTES = 2**16


def select_anchors(data: np.ndarray, num_windows: int, window_size: int) -> np.ndarray:
    """Return the minimizer position for each of the first ``num_windows`` sliding windows.

    Of a window's ``window_size`` positions, the minimizer has the smallest hash, leftmost on ties.
    It depends only on the content, so identical windows always select the same relative offset.
    """
    num_grams = num_windows + window_size - 1
    grams = np.ndarray(num_grams, "<u8", data, strides=(1,))
    hashes = (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.uint32)
    min_keys = hashes << 16 | np.arange(num_grams, dtype=np.uint32)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span += step
    return min_keys & 0xFFFF


def find_repeated_positions(
    data: np.ndarray, text_offsets: np.ndarray, depth: int
) -> np.ndarray:
    """Return the sorted start positions of all ``depth``-byte substrings that occur more than once.

    ``text_offsets`` splits ``data`` into texts. Matches never cross a text boundary.

    Uses bucket-pointer refinement (Schürmann and Stoye, "An incomplex algorithm for fast suffix
    array construction", 2007), stopping at ``depth``. Each suffix points to the first slot of its
    bucket in the suffix array. A bucket is refined by sorting its suffixes on the pointers of the
    suffixes at a later offset. All unresolved buckets are refined in one vectorised pass, and the
    next pass sorts on the updated pointers, so the offset doubles. Singleton buckets are final.
    """
    if len(data) > MAX_BLOCK_BYTES:
        raise ValueError(f"a block holds at most {MAX_BLOCK_BYTES} bytes")
    suffix_lengths = np.repeat(text_offsets[1:], np.diff(text_offsets)) - np.arange(
        len(data)
    )
    suffixes = np.flatnonzero(suffix_lengths >= QGRAM_BYTES)
    slots = np.arange(len(suffixes))
    pointers = np.zeros(len(data), np.int64)
    keys = np.zeros(len(suffixes), np.int64)
    for offset in range(QGRAM_BYTES):
        keys = keys << 8 | data[offset:][suffixes]

    sorted_depth = QGRAM_BYTES
    while len(suffixes):
        sorted_keys = np.sort(keys << POSITION_BITS | suffixes)
        keys = sorted_keys >> POSITION_BITS
        suffixes = sorted_keys & (MAX_BLOCK_BYTES - 1)
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        pointers[suffixes] = np.maximum.accumulate(slots * is_boundary[:-1])
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        if sorted_depth == depth:
            return np.sort(suffixes[is_tied])
        offset = min(sorted_depth, depth - sorted_depth)
        sorted_depth += offset
        unresolved = np.flatnonzero(
            is_tied & (suffix_lengths[suffixes] >= sorted_depth)
        )
        suffixes = suffixes[unresolved]
        slots = slots[unresolved]
        keys = pointers[suffixes] << POSITION_BITS | pointers[suffixes + offset]
    return suffixes
