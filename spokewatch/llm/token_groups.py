"""Shingle hashing and the groups of similar token sets that form a token-group matrix."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

# Each token's membership within a group is stored as a 64-bit mask.
MAX_MEMBERS = 64

_TOKENS_PER_PRODUCT = 2**15


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes (tokens) of all ``width``-word shingles.

    The text is ASCII-lowercased and split on ASCII whitespace. A non-blank text with fewer than
    ``width`` words produces a single shingle.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if len(word_hashes) == 0:
        return np.empty(0, np.int64)
    count = max(1, len(word_hashes) - width + 1)
    hashes = word_hashes[:count]
    for offset in range(1, min(width, len(word_hashes))):
        hashes = (hashes ^ hashes >> 29) * 0x9E3779B97F4A7C15 + word_hashes[
            offset : offset + count
        ]
    return _deduplicate_sorted(hashes.view(np.int64))


class TokenSetGroup(NamedTuple):
    """Up to ``MAX_MEMBERS`` sets, stored as a sorted union with a membership bitmask per token."""

    nodes: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(
        cls, nodes: Sequence[int], token_sets: Sequence[np.ndarray]
    ) -> TokenSetGroup:
        """Build a group from sorted token sets and their corresponding node ids."""
        tokens = _deduplicate_sorted(np.concatenate(token_sets))
        masks = np.zeros(len(tokens), np.uint64)
        for member, token_set in enumerate(token_sets):
            masks[np.searchsorted(tokens, token_set)] |= np.uint64(1 << member)
        sizes = np.array([len(token_set) for token_set in token_sets])
        return cls(np.array(nodes), sizes, tokens, masks.view(np.int64))

    def probes(self, shared_tokens: np.ndarray, percent: int) -> Iterator[tuple]:
        """Yield each member's node id, size, prefix tokens and maximum candidate size per token.

        ``shared_tokens`` lists the tokens that also occur in other groups, rarest first. The
        overlap of two sets is bounded by the tokens remaining in each from their first common
        token onward. Only a short prefix therefore needs probing (prefix filtering), and each
        token's position limits the size of the candidates it can match.
        """
        masks = self.holders[np.searchsorted(self.tokens, shared_tokens)]
        for member, (node, size) in enumerate(zip(self.nodes, self.sizes)):
            tokens = shared_tokens[masks >> member & 1 == 1]
            bounds = np.arange(len(tokens), 0, -1)
            bounds = bounds[100 * bounds >= percent * size]
            if len(bounds):
                yield node, size, tokens[: len(bounds)], bounds * (
                    100 + percent
                ) // percent - size

    def links(self, other: TokenSetGroup, percent: int) -> np.ndarray:
        """Return a boolean matrix of member pairs with Jaccard similarity of at least ``percent``.

        A member's overlap with the union of ``other`` is an upper bound on its overlap with any set
        in that group. Exact overlaps are computed only for members that pass this filter.
        """
        indices = np.searchsorted(other.tokens, self.tokens).clip(
            max=len(other.tokens) - 1
        )
        is_shared = other.tokens[indices] == self.tokens
        left_masks = self.holders[is_shared]
        right_masks = other.holders[indices[is_shared]]
        max_overlap = sum(
            bits.sum(axis=0, dtype=np.int64) for bits in self._bits(left_masks)
        )
        candidates = np.flatnonzero(100 * max_overlap >= percent * self.sizes)
        adjacency = np.zeros((len(self.nodes), len(other.nodes)), bool)
        if len(candidates):
            overlap = sum(
                (left[:, candidates].T @ right).astype(np.int64)
                for left, right in zip(self._bits(left_masks), other._bits(right_masks))
            )
            union = self.sizes[candidates, None] + other.sizes - overlap
            adjacency[candidates] = 100 * overlap >= percent * union
        return adjacency

    def forest(self, other: TokenSetGroup, percent: int) -> set[tuple[int, int]]:
        """Return ``(node, root)`` edges, rooting each connected component at its smallest node."""
        adjacency = self.links(other, percent)
        sentinel = np.iinfo(np.int64).max
        left, right = self.nodes, other.nodes
        while True:
            right = np.minimum(
                right, np.where(adjacency, left[:, None], sentinel).min(axis=0)
            )
            next_left = np.minimum(
                left, np.where(adjacency, right, sentinel).min(axis=1)
            )
            if (next_left == left).all():
                edges = zip([*self.nodes, *other.nodes], [*left, *right])
                return {(node, root) for node, root in edges if node != root}
            left = next_left

    def degrees(self, other: TokenSetGroup, percent: int) -> Iterator[tuple[int, int]]:
        """Return ``(node, degree)`` pairs across two groups or within one, excluding self-loops."""
        adjacency = self.links(other, percent)
        if self.nodes[0] == other.nodes[0]:
            return zip(self.nodes, adjacency.sum(axis=1) - 1)
        return zip(
            [*self.nodes, *other.nodes],
            [*adjacency.sum(axis=1), *adjacency.sum(axis=0)],
        )

    def _bits(self, masks: np.ndarray) -> Iterator[np.ndarray]:
        """Unpack ``masks`` into token-by-member matrices, each with a bounded number of rows."""
        for start in range(0, len(masks), _TOKENS_PER_PRODUCT):
            mask_bytes = (
                masks[start : start + _TOKENS_PER_PRODUCT].astype("<i8").view(np.uint8)
            )
            bits = np.unpackbits(
                mask_bytes.reshape(-1, 8), 1, len(self.nodes), "little"
            )
            yield bits.astype(np.float32)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]
