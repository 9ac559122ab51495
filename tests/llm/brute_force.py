"""Plain Python reference implementations of the corpus operators over (id, text) pairs."""

import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

Docs = list[tuple[int | None, str | None]]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def sliding_windows(words: list[str], n_words: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + n_words])
        for start in range(len(words) - n_words + 1)
    ]


def remove_shared_lines(
    docs: Docs, min_chars: int = 40, min_docs: int = 5
) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= min_chars:
                ids_by_line[normalize(line)].add(doc_id)
    max_id_by_line = {
        line: max(ids) for line, ids in ids_by_line.items() if len(ids) >= min_docs
    }

    rows = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id in (None, max_id_by_line.get(normalize(line), doc_id))
        ]
        rows.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return rows


def repeated_word_positions(docs: Docs, n_words: int) -> dict[tuple, set[int]]:
    """Map each distinct (id, text) pair to the word positions covered by previously seen n-grams."""

    def sort_key(doc: tuple[int | None, str]) -> tuple:
        doc_id, text = doc
        if doc_id is None:
            return math.inf, zlib.crc32(text.encode()), text
        return doc_id, zlib.crc32(f"{doc_id} {text}".encode()), text

    distinct_docs = {(doc_id, text or "") for doc_id, text in docs}
    seen, positions_by_doc = set(), defaultdict(set)
    for doc in sorted(distinct_docs, key=sort_key):
        for start, ngram in enumerate(sliding_windows(split_words(doc[1]), n_words)):
            if ngram in seen:
                positions_by_doc[doc].update(range(start, start + n_words))
            seen.add(ngram)
    return positions_by_doc


def ngram_set(text: str | None, n_words: int = 5) -> set[tuple[str, ...]]:
    words = split_words(ascii_lower(text or ""))
    return set(sliding_windows(words, n_words)) or {tuple(words)}


def jaccard_classes(
    docs: Docs, n_words: int = 5, threshold: float = 0.8
) -> list[tuple]:
    ngrams = {
        doc_id: ngram_set(text, n_words) for doc_id, text in docs if doc_id is not None
    }
    clusters = {doc_id: {doc_id} for doc_id in ngrams}
    n_links = Counter()
    for a, b in combinations(ngrams, 2):
        n_shared = len(ngrams[a] & ngrams[b])
        if n_shared / (len(ngrams[a]) + len(ngrams[b]) - n_shared) >= threshold:
            n_links.update([a, b])
            if clusters[a] is not clusters[b]:
                merged = clusters[a] | clusters[b]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(members), n_links[doc_id]) for doc_id, members in clusters.items()
    ]


def rule_statistics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = sliding_windows(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def source_targets(
    sizes: dict, weights: dict, budget_ratio: float = 1.5, max_copies: int = 2
) -> dict:
    """Allocate the budget by weight, repeatedly redistributing the excess from capped sources."""
    targets = {source: 0.0 for source in sizes if not weights.get(source)}
    while unallocated := sizes.keys() - targets.keys():
        scale = (budget_ratio * sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, unallocated)
        )
        allocations = {source: scale * weights[source] for source in unallocated}
        capped_sources = [
            source
            for source in unallocated
            if allocations[source] > max_copies * sizes[source]
        ]
        targets |= {
            source: max_copies * sizes[source] for source in capped_sources
        } or allocations
    return targets
