"""Batched pre-tokenization and merging for byte-level BPE tokenizers."""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from spokewatch.llm.batches import lengths_to_offsets

# Pre-tokenization regex of tokenizers with an end-of-word suffix, exactly as in their config files.
CONTRACTION = "'s|'t|'re|'ve|'m|'ll|'d"
SPLIT_PATTERN = CONTRACTION + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Longer words are merged individually with a heap, since the vectorised merge takes quadratic time.
MAX_SHORT_WORD_BYTES = 48

_UNKNOWN, _SPACE, _LETTER, _DIGIT, _SIGN, _DROPPED = range(6)
_NON_LATIN_PATTERN = re.compile("[^\x00-˿]")


def load_tokenizer(path: str) -> tuple[WordSplitter, Vocabulary]:
    """Load a byte-level BPE tokenizer from a ``tokenizers`` JSON file.

    The tokenizer must either be lossless, or lowercase, drop whitespace and use an end-of-word
    suffix. Any other configuration raises ``ValueError``.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model, added = spec["model"], spec["added_tokens"]
    options = [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    options += [
        t[key]
        for t in added
        for key in ("single_word", "lstrip", "rstrip", "normalized")
    ]
    special_ids = {token["content"]: token["id"] for token in added}
    for splitter in (LosslessSplitter, LowerCaseSplitter):
        if model["type"] == "BPE" and not any(options) and splitter.fits(spec):
            return splitter(Tokenizer.from_file(path), special_ids), Vocabulary(
                model, special_ids
            )
    raise ValueError(
        f"{path} is no byte-level BPE that is lossless or lower-cases with word ends"
    )


class WordSplitter(ABC):
    """Base pre-tokenizer that normalises texts and splits them into words.

    Each character is classified on first use by the tokenizer's own rules, so the result doesn't
    depend on Python's Unicode version.
    """

    def __init__(self, tokenizer: Tokenizer, special_tokens: Sequence[str]) -> None:
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the UTF-8 words of all texts as one array, and each text's offsets into it."""
        parts, text_starts, special_indices = [], [], []
        for text in texts.to_pylist():
            text_starts.append(len(parts))
            for index, part in enumerate(self._special.split(text)):
                if index % 2:
                    special_indices.append(len(parts))
                parts.append(part if index % 2 else self._normalised(part))
        joined = " ".join([*parts, ""])
        offsets = lengths_to_offsets([len(part) + 1 for part in parts])

        codepoints = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        classes = self._kinds_of(codepoints)
        classes[offsets[1:] - 1] = _DROPPED
        is_start = self._opens(
            np.concatenate([[True], classes[1:] != classes[:-1]]), classes, codepoints
        )
        for match in re.finditer(CONTRACTION, joined):
            if is_start[match.start()]:
                is_start[match.start() + 1], is_start[match.end()] = False, True
        for part in special_indices:
            is_start[offsets[part] + 1 : offsets[part + 1] - 1] = False

        starts = np.flatnonzero(is_start)
        data = joined.encode()
        byte_starts = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[
            starts
        ]
        buffers = [
            None,
            pa.py_buffer(np.append(byte_starts, len(data))),
            pa.py_buffer(data),
        ]
        is_word = classes[starts] != _DROPPED
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).filter(
            is_word
        )
        return words.dictionary_encode(), np.searchsorted(
            starts[is_word], offsets[[*text_starts, -1]]
        )

    @staticmethod
    @abstractmethod
    def fits(spec: dict) -> bool:
        """Return whether this splitter supports the given tokenizer config."""

    @abstractmethod
    def _kind(self, char: str) -> int:
        """Classify a character by pre-tokenizing a sample string that contains it."""

    @abstractmethod
    def _opens(
        self, boundaries: np.ndarray, classes: np.ndarray, codepoints: np.ndarray
    ) -> np.ndarray:
        """Return a word-start mask from the character class boundaries, ignoring contractions."""

    def _normalised(self, text: str) -> str:
        return text

    def _pieces(self, text: str) -> int:
        return len(self._pre_tokenizer.pre_tokenize_str(text))

    @cached_property
    def _kinds(self) -> np.ndarray:
        return np.full(0x110000, _UNKNOWN, np.uint8)

    def _kinds_of(self, codepoints: np.ndarray) -> np.ndarray:
        classes = self._kinds.take(codepoints)
        uncached = np.unique(codepoints[classes == _UNKNOWN])
        for codepoint in uncached.tolist():
            self._kinds[codepoint] = self._kind(chr(codepoint))
        return self._kinds.take(codepoints) if len(uncached) else classes


class LosslessSplitter(WordSplitter):
    """Preserves every byte. Words include one leading space; other whitespace is its own word."""

    @staticmethod
    def fits(spec: dict) -> bool:
        expected_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        return (
            expected_config.items() <= (spec["pre_tokenizer"] or {}).items()
            and (spec["decoder"] or {}).get("type") == "ByteLevel"
            and not (spec["normalizer"] or spec["model"].get("end_of_word_suffix"))
        )

    def _kind(self, char: str) -> int:
        samples = {"a": _LETTER, "1": _DIGIT, "!": _SIGN}
        return next(
            (samples[c] for c in samples if self._pieces(c + char) == 1), _SPACE
        )

    def _opens(
        self, boundaries: np.ndarray, classes: np.ndarray, codepoints: np.ndarray
    ) -> np.ndarray:
        leading = np.flatnonzero(
            (classes[:-1] == _SPACE) & boundaries[1:] & (classes[1:] != _DROPPED)
        )
        boundaries[leading], boundaries[leading + 1] = True, codepoints[leading] != ord(
            " "
        )
        return boundaries


class LowerCaseSplitter(WordSplitter):
    """Lowercases text, drops whitespace, and treats each digit as a separate word."""

    @staticmethod
    def fits(spec: dict) -> bool:
        pre_tokenizers = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        normalizers = [
            step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])
        ]
        return (
            bool(spec["model"].get("end_of_word_suffix"))
            and pre_tokenizers[0].get("pattern") == {"Regex": SPLIT_PATTERN}
            and normalizers == ["NFC", "Replace", "Lowercase"]
            and not spec["decoder"]
        )

    def _kind(self, char: str) -> int:
        return {1: _LETTER, 2: _DROPPED, 3: _SIGN, 4: _DIGIT}[
            self._pieces(f"a{char * 2}a")
        ]

    def _opens(
        self, boundaries: np.ndarray, classes: np.ndarray, codepoints: np.ndarray
    ) -> np.ndarray:
        return boundaries | (classes == _DIGIT)

    def _normalised(self, text: str) -> str:
        """Lowercase in Python, falling back to the tokenizer where the results could differ.

        The fallback covers final sigma, code points unknown to Python, and non-NFC text.
        """
        non_latin = set() if text.isascii() else set(_NON_LATIN_PATTERN.findall(text))
        if "Σ" in non_latin or "Cn" in map(unicodedata.category, non_latin):
            return self._normalizer.normalize_str(text)
        if non_latin and not unicodedata.is_normalized("NFC", text):
            return self._normalizer.normalize_str(text)
        return text.lower()


class Vocabulary:
    """A BPE vocabulary: tokens indexed by id, and the ranked merge rules used to encode words."""

    def __init__(self, model: dict, special_ids: dict[str, int]) -> None:
        vocab = model["vocab"] | special_ids
        id_to_token = {token_id: token for token, token_id in vocab.items()}
        self.tokens = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)]
        )
        self.specials = {
            token.encode(): [token_id] for token, token_id in special_ids.items()
        }
        self.word_end = model.get("end_of_word_suffix") or ""
        alphabet = _bytes_to_unicode()
        self._inner = np.array([vocab[char] for char in alphabet])
        self._last = np.array([vocab[char + self.word_end] for char in alphabet])
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in model["merges"]]
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in model["merges"]]
        )

    def spellings(self) -> pa.Array:
        """Return the decoded bytes of each token id. The end-of-word suffix decodes to a space."""
        byte_decoder = {
            ord(char): byte for byte, char in enumerate(_bytes_to_unicode())
        }

        def decode_token(token: str) -> bytes:
            if token.encode() in self.specials:
                return token.encode() + b" " * bool(self.word_end)
            stem = token.removesuffix(self.word_end)
            return stem.translate(byte_decoder).encode("latin-1") + b" " * (
                stem != token
            )

        return pa.array(
            [token and decode_token(token) for token in self.tokens.to_pylist()]
        )

    def merge(
        self, data: np.ndarray, offsets: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply exact BPE to the selected words, returning parallel arrays of word and token ids.

        Tokens stay in order within each word. Words with the same symbol count are batched into a
        matrix. Each applies its highest-priority merge, leftmost on ties, and then moves to the
        batch of words that are one symbol shorter.
        """
        lengths = np.diff(offsets)[word_ids]
        token_word_ids = [word_ids[:0]]
        token_ids = [word_ids[:0]]
        for word_id in word_ids[lengths > MAX_SHORT_WORD_BYTES]:
            (symbols,) = self._symbols(
                data[None, offsets[word_id] : offsets[word_id + 1]]
            )
            token_ids.append(self._merge_long(symbols.tolist()))
            token_word_ids.append(np.full(len(token_ids[-1]), word_id))

        max_length = lengths[lengths <= MAX_SHORT_WORD_BYTES].max(initial=0)
        active, symbols = word_ids[:0], np.empty((0, max_length), np.int64)
        for length in range(max_length, 0, -1):
            new_words = word_ids[lengths == length]
            new_symbols = self._symbols(
                data[offsets[new_words, None] + np.arange(length)]
            )
            active, symbols = np.concatenate([active, new_words]), np.vstack(
                [symbols, new_symbols]
            )
            pairs = symbols[:, :-1] << 32 | symbols[:, 1:]
            # Pairs with no merge rule get rank -1, which sorts last when viewed as unsigned.
            ranks = np.full(symbols.shape, -1)
            ranks[:, :-1] = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            pos = ranks.view(np.uint64).argmin(axis=1)
            rank = ranks[np.arange(len(pos)), pos]
            token_word_ids.append(np.repeat(active[rank < 0], length))
            token_ids.append(symbols[rank < 0].ravel())
            active, symbols, pos, rank = (
                arr[rank >= 0] for arr in (active, symbols, pos, rank)
            )
            symbols = np.where(
                np.arange(length - 1) < pos[:, None], symbols[:, :-1], symbols[:, 1:]
            )
            symbols[np.arange(len(pos)), pos] = self._merged[rank]
        return np.concatenate(token_word_ids), np.concatenate(token_ids)

    def _symbols(self, word_bytes: np.ndarray) -> np.ndarray:
        return np.hstack(
            [self._inner[word_bytes[:, :-1]], self._last[word_bytes[:, -1:]]]
        )

    @cached_property
    def _ranks(self) -> dict[tuple[int, int], int]:
        return {divmod(pair, 2**32): rank for rank, pair in enumerate(self._pairs)}

    def _merge_long(self, symbols: list[int | None]) -> np.ndarray:
        """Merge one word in O(n log n), using a heap and a linked list with ``None`` sentinels."""
        symbols = [None, *symbols, None]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap = []

        def get_rank(pos: int) -> int | None:
            return self._ranks.get((symbols[pos], symbols[next_pos[pos]]))

        def push_candidate(pos: int) -> None:
            if (rank := get_rank(pos)) is not None:
                heapq.heappush(heap, (rank, pos))

        for pos in range(len(symbols) - 1):
            push_candidate(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                symbols[pos], symbols[next_pos[pos]] = int(self._merged[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return np.array([symbol for symbol in symbols if symbol is not None])


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level alphabet: visible bytes map to themselves, others to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]
