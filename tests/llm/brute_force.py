"""Brute-force reference implementations of the corpus operators, for small inputs."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def remove_repeated_spans(docs, length):
    """Yield each document's id, size in bytes, removed spans and remaining bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        hash(text[i : i + length])
        for _, text in texts
        for i in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[hash(text[i : i + length])] > 1:
                mask[i : i + length] = b"x" * length
        remaining = bytes(byte for byte, masked in zip(text, mask) if not masked)
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", mask)
        ], remaining


def passages(docs, width):
    """Yield each document's word spans covered by repeated n-grams of ``width`` words."""
    texts = [tuple(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for _, text in docs]
    counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    for text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if counts[text[i : i + width]] > 1:
                mask[i : i + width] = b"x" * width
        yield [passage.span() for passage in re.finditer(b"x+", mask)]


def links(docs, width, percent):
    """Return each row's shingle set and the rows meeting the Jaccard threshold, itself included."""
    sets, postings = [], defaultdict(list)
    for row, (_, text) in enumerate(docs):
        words = tuple(re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)))
        starts = range(max(1, len(words) - width + 1)) if words else ()
        sets.append(frozenset(words[i : i + width] for i in starts))
        for shingle in sets[-1]:
            postings[shingle].append(row)

    def find_similar_rows(query):
        counts = Counter(row for shingle in query for row in postings[shingle]).items()
        return [
            row
            for row, n in counts
            if 100 * n >= percent * (len(query) + len(sets[row]) - n)
        ]

    return sets, list(map(find_similar_rows, sets))


def find_similarity_clusters(docs, width, percent):
    """Yield each document's id, shingle count, minimum id in its cluster and cluster size."""
    shingle_sets, adjacency = links(docs, width, percent)
    clusters = [{row} for row in range(len(docs))]
    for row, neighbours in enumerate(adjacency):
        for neighbour in neighbours:
            if clusters[row] is not clusters[neighbour]:
                merged = clusters[row] | clusters[neighbour]
                for member in merged:
                    clusters[member] = merged
    for (doc_id, _), shingles, members in zip(docs, shingle_sets, clusters):
        ids = [docs[member][0] for member in members if docs[member][0] is not None]
        yield doc_id, len(shingles), min(ids, default=None), len(members)


def tokenize_license_text(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_license_matches(text, rules):
    """Return every rule match and its suppression flag, without using the keyword filter."""
    normalized = " ".join(tokenize_license_text(text))
    matches = []
    for rule_index, rule in enumerate(rules):
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized):
            start = normalized.count(" ", 0, match.start())
            matches.append((start, start + match[0].count(" ") + 1, rule_index))

    def suppresses(other, candidate):
        span = set(range(*candidate[:2]))
        other_span = set(range(*other[:2]))
        return span < other_span or bool(
            span & other_span and not other_span < span and other[2] < candidate[2]
        )

    return [
        (*m, any(suppresses(other, m) for other in matches)) for m in sorted(matches)
    ]


def find_secret_spans(text):
    """Return (kind, start, end) for each match of the three secret patterns."""
    key_pattern = "(password|passwd|secret|token|api_?key)"
    assign_pattern = (
        rf"""(?ai){key_pattern}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assign_pattern, text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def find_overlap(text, item, window=13, max_substitutions=2, min_words=8):
    """Return the first and last overlapping word index and minimum Hamming distance, or None."""
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (s or "").lower()) for s in (text, item)
    )
    if len(item_words) < window:
        window, max_substitutions = len(item_words), 0
    windows = [
        (i, sum(a != b for a, b in zip(doc_words[i : i + window], item_words[start:])))
        for i in range(len(doc_words) - window + 1)
        for start in range(len(item_words) - window + 1)
    ]
    matches = [
        (i, distance) for i, distance in windows if distance <= max_substitutions
    ]
    if matches and window >= min_words:
        return (
            matches[0][0],
            matches[-1][0] + window - 1,
            min(distance for _, distance in matches),
        )
    return None


def find_nearest_neighbours(vectors, query_ids, k=10):
    """Yield (query id, rank, neighbour id, distance), given a dict of vectors keyed by id."""
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[vec_id] for vec_id in ids], np.float64)
    for query_id in query_ids:
        distances = np.sqrt(((matrix - np.array(vectors[query_id])) ** 2).sum(axis=1))
        order = [i for i in np.argsort(distances, kind="stable") if ids[i] != query_id]
        for rank, i in enumerate(order[:k], 1):
            yield query_id, rank, int(ids[i]), float(distances[i])
