"""Unoptimized pure-Python reference implementations of the corpus operators."""

from __future__ import annotations

import itertools
import math
import re
import unicodedata
import zlib
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def letter_runs(text: str | None) -> list[str]:
    return "".join(
        c if unicodedata.category(c)[0] in "LMN" else " " for c in (text or "").lower()
    ).split()


def is_held_out(doc_id: int, num_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == 0


def compute_quality_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 50 or 100 * num_repeated > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def mix_targets(
    sizes: Mapping, weights: Mapping, budget: float, max_repeats: int
) -> dict:
    targets, remaining_budget = {
        source: 0.0 for source in sizes if not weights.get(source)
    }, budget * sum(sizes.values())
    while unallocated := [source for source in sizes if source not in targets]:
        shares = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in unallocated)
            for source in unallocated
        }
        limits = {source: max_repeats * sizes[source] for source in unallocated}
        capped = {
            source: limit for source, limit in limits.items() if shares[source] > limit
        }
        targets |= capped or shares
        remaining_budget -= sum(capped.values())
    return targets


def has_overlap(
    document: str | None,
    item: str | None,
    window_size: int = 13,
    min_matches: int = 11,
    min_item_words: int = 6,
) -> bool:
    doc_words = letter_runs(document)
    item_words = letter_runs(item)
    item_positions = defaultdict(list)
    for item_pos, word in enumerate(item_words):
        item_positions[word].append(item_pos)
    diagonals = defaultdict(list)
    for doc_pos, word in enumerate(doc_words):
        for item_pos in item_positions.get(word, ()):
            diagonals[doc_pos - item_pos].append(doc_pos)
    required_matches = min(min_matches, len(item_words))
    spans = (
        last - first
        for matches in diagonals.values()
        for first, last in zip(matches, matches[required_matches - 1 :])
    )
    return len(item_words) >= min_item_words and any(
        span < window_size for span in spans
    )


def unigram_scores(
    texts: Sequence[str | None], training_mask: Sequence[bool]
) -> list[tuple[int, int, int, float]]:
    tokenized_docs = [[*lower_words(text), None] for text in texts]
    counts = Counter(
        itertools.chain.from_iterable(itertools.compress(tokenized_docs, training_mask))
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(math.log10((counts[t] + 0.1) / smoothed_total) for t in tokens),
        )
        for tokens in tokenized_docs
    ]


def shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    tokens = lower_words(text)
    return (
        {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, 1))
        }
        if tokens
        else set()
    )


def connected_components(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def duplicate_groups(
    texts: Mapping[int, str | None], shingle_size: int
) -> list[tuple[int, int, int, bool]]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        close_in_size = (
            0 < 80 * max(len(left), len(right)) <= 100 * min(len(left), len(right))
        )
        return close_in_size and 100 * (num_shared := len(left & right)) >= 80 * (
            len(left) + len(right) - num_shared
        )

    group_ids = connected_components(
        list(shingle_sets),
        [
            (a, b)
            for a, b in itertools.combinations(shingle_sets, 2)
            if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
        ],
    )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            group_ids[doc_id],
            group_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    ]
