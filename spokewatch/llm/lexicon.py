"""A minimal acyclic finite-state transducer from words to token ids, stored as one flat array.

Based on Mihov and Maurel, "Direct construction of minimal acyclic subsequential transducers", 2001.
Each arc consumes a byte and emits the common prefix of the remaining ids of all words that use it.
Pushing outputs towards the root lets equivalent states be merged, so words also share suffixes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np

from spokewatch.llm.batches import lengths_to_offsets, concat_ranges

# End-of-word marker. This byte never occurs in valid UTF-8.
END = 0xFF

_CELL_DTYPE = np.dtype("<i4")


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialise a transducer that maps each word in ``entries`` to its token ids."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        items: list[tuple[bytes, tuple]], depth: int, num_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(items, lambda item: item[0][depth]):
            group = list(group)
            prefix = (
                group[0][1]
                if len(group) == 1
                else commonprefix([ids for _, ids in group])
            )
            target = 0 if label == END else build_state(group, depth + 1, len(prefix))
            arcs.append((label, target, prefix[num_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    words = sorted((word + bytes([END]), tuple(ids)) for word, ids in entries.items())
    root = build_state(words, 0, 0)
    keys = [
        state << 8 | label for arcs, state in states.items() for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [ids for arcs in states for _, _, ids in arcs]
    offsets = lengths_to_offsets([len(ids) for ids in outputs])
    sections = (
        [root, len(keys)],
        keys,
        targets,
        offsets,
        [i for ids in outputs for i in ids],
    )
    return b"".join(np.array(section, _CELL_DTYPE).tobytes() for section in sections)


class Lexicon:
    """A compiled transducer, memory-mapped so that all workers on a host share one copy."""

    def __init__(self, path: str) -> None:
        cells = np.asarray(np.memmap(path, _CELL_DTYPE, mode="r"))
        self.root, num_arcs = cells[:2]
        sections = np.split(cells[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1])
        self.keys, self.targets, self.output_bounds, self.outputs = sections

    def look_up(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Look up a batch of words, one byte per step. ``offsets`` delimits the words in ``data``.

        Returns a mask of the words found, followed by parallel arrays of word indices and token ids
        for those words. Each word's ids are in order, but not necessarily contiguous.
        """
        found = np.zeros(len(offsets) - 1, bool)
        words = np.arange(len(found) if len(self.keys) else 0)
        states = np.full(len(words), self.root)
        positions = offsets[words]
        matched_words = [words[:0]]
        matched_arcs = [words[:0]]
        while len(words):
            at_end = positions == offsets[words + 1]
            keys = states << 8 | np.where(
                at_end, END, data.take(positions, mode="clip")
            )
            arcs = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
            has_arc = self.keys[arcs] == keys
            matched_words.append(words[has_arc])
            matched_arcs.append(arcs[has_arc])
            found[words[has_arc & at_end]] = True
            active = has_arc & ~at_end
            words = words[active]
            states = self.targets[arcs[active]]
            positions = positions[active] + 1

        words = np.concatenate(matched_words)
        arcs = np.concatenate(matched_arcs)
        starts = self.output_bounds[arcs]
        lengths = (self.output_bounds[arcs + 1] - starts) * found[words]
        return (
            found,
            np.repeat(words, lengths),
            self.outputs[concat_ranges(starts, lengths)],
        )
