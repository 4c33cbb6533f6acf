"""Brute-force reference implementations of the corpus operators in plain Python."""

import re
from collections import Counter, defaultdict

from tests.llm.support import LOWER_ASCII


def remove_duplicate_substrings(docs, window_size: int) -> list[tuple]:
    """Remove previously seen byte windows and return (doc_id, n_bytes, spans, kept) rows."""
    seen, results = set(), []
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, len(data), spans, deduplicated))
    return results


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_ASCII))
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def find_near_duplicates(docs) -> list[tuple]:
    """Group documents by Jaccard similarity and return (doc_id, n_shingles, component_id, kept)."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs}
    inverted_index = defaultdict(list)
    parent = {doc_id: doc_id for doc_id in shingle_sets}

    def find_root(doc_id):
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, n_shared in Counter(
            candidate
            for shingle in doc_shingles
            for candidate in inverted_index[shingle]
        ).items():
            if 100 * n_shared >= 75 * (
                len(doc_shingles) + len(shingle_sets[other_id]) - n_shared
            ):
                min_root, max_root = sorted([find_root(doc_id), find_root(other_id)])
                parent[max_root] = min_root
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (i, len(doc_shingles), find_root(i), find_root(i) == i)
        for i, doc_shingles in shingle_sets.items()
    ]


def detect_contamination(docs, benchmark, ngram_size: int = 13) -> list[tuple]:
    """Match benchmark n-grams and return (doc_id, n_words, hit_words, item_ids, contaminated)."""

    def tokenize(text):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_ASCII)
            )
        )

    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, min(len(words), 1))):
            items_by_ngram[words[start : start + ngram_size]].add(item_id)
    results = []
    lengths = set(map(len, items_by_ngram))
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in items_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= items_by_ngram[words[start : start + length]] - {None}
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (doc_id, len(words), sorted(hit_positions), sorted(item_ids), contaminated)
        )
    return results
