"""Brute-force reference implementations that compute the operators' expected results."""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import combinations, groupby
from pathlib import Path

from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from gatewind.llm.packing import DEFAULT_TOKENIZER
from tests.llm.samples import Doc


def find_true_spans(flags: list[bool]) -> list[tuple[int, int]]:
    runs = [
        list(run) for flag, run in groupby(range(len(flags)), flags.__getitem__) if flag
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def repeats(docs: list[Doc], window_bytes: int) -> list[tuple]:
    """Remove duplicate substrings; return each document's id, size, removed spans and kept bytes."""
    encoded_texts = [(text or "").encode() for _, text in docs]
    window_counts = Counter(
        data[pos : pos + window_bytes]
        for data in encoded_texts
        for pos in range(len(data) - window_bytes + 1)
    )
    results = []
    for (doc_id, _), data in zip(docs, encoded_texts):
        removed_mask = [False] * len(data)
        for pos in range(len(data) - window_bytes + 1):
            if window_counts[data[pos : pos + window_bytes]] > 1:
                removed_mask[pos : pos + window_bytes] = [True] * window_bytes
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append((doc_id, len(data), find_true_spans(removed_mask), kept_bytes))
    return results


def compute_quality_metrics(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in duplicate 5-grams."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    duplicate_positions = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(duplicate_positions),
    )


def compute_contamination(
    docs: list[Doc], items: list[Doc], ngram_size: int
) -> list[tuple]:
    """Return each document's id, word count, matched word count, matched item ids and clean text."""

    def tokenize(text: str | None) -> list[re.Match]:
        return list(
            re.finditer(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    item_ids_by_ngram = {}
    for item_id, text in items:
        words = [word[0] for word in tokenize(text)]
        for pos in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[pos : pos + ngram_size]), set()
            ).add(item_id)
    results = []
    for doc_id, text in docs:
        matches = tokenize(text)
        words = [match[0] for match in matches]
        hit_mask = [False] * len(matches)
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for pos in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[pos : pos + length])):
                    hit_mask[pos : pos + length] = [True] * length
                    matched_ids |= ids
        clean_bytes = bytearray((text or "").encode())
        for start, stop in reversed(find_true_spans(hit_mask)):
            del clean_bytes[matches[start].start() : matches[stop - 1].end()]
        sorted_ids = sorted(map(str, matched_ids - {None}))
        results.append(
            (
                doc_id,
                len(words),
                sum(hit_mask),
                sorted_ids,
                text and clean_bytes.decode(),
            )
        )
    return results


def simhash(text: str | None, shingle_size: int = 4) -> int:
    """Return the SimHash fingerprint as a signed 64-bit integer."""
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[pos : pos + shingle_size]), 42)
        for pos in starts
    ]
    bits = [
        2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
        for bit in range(64)
    ]
    return sum(is_set << bit for bit, is_set in enumerate(bits)) - (bits[63] << 64)


def find_close_pairs(
    fingerprints: set[int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(sorted(fingerprints), 2)
    return [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def connected_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicates(docs: list[Doc], max_distance: int = 4) -> list[tuple]:
    """Return each document's id, fingerprint and the smallest id in its near-duplicate cluster."""
    fingerprints = [simhash(text) for _, text in docs]
    cluster_ids = connected_components(
        set(fingerprints), find_close_pairs(set(fingerprints), max_distance)
    )
    canonical_ids = {}
    docs_with_id = (
        (doc_id, fingerprint)
        for (doc_id, _), fingerprint in zip(docs, fingerprints)
        if doc_id is not None
    )
    for doc_id, fingerprint in sorted(docs_with_id):
        canonical_ids.setdefault(cluster_ids[fingerprint], doc_id)
    return [
        (doc[0], fingerprint, canonical_ids.get(cluster_ids[fingerprint]))
        for doc, fingerprint in zip(docs, fingerprints)
    ]


def read_tokenizer_definition(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encode_texts(texts: list[str], name: str = DEFAULT_TOKENIZER) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
