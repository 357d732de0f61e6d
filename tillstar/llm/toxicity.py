"""Toxicity scoring with a learned lexicon, fuzzy matching and context weighting.

`train` learns which words indicate toxic documents and fits a logistic regression on the resulting evidence. `score`
scans full texts with the lexicon's automaton. A match is upweighted if it targets someone, and downweighted if it is
quoted, in reported speech or negated.
"""

from __future__ import annotations

import bisect
import itertools
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm import batches, columns
from tillstar.llm.levenshtein import LexiconAutomaton
from tillstar.storage import materialize

QUOTE_MARKS = '"“”„«»'
# Context words that indicate a nearby match is targeted, in reported speech or negated.
SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself u ur du dich dein tu toi vous tú usted eres".split()
)
REPORTING_WORDS = frozenset(
    "said says called calling wrote quote quoted quoting word term insult slur".split()
)
NEGATION_WORDS = frozenset("not never isn aren wasn nicht kein jamais nunca".split())

CONTEXT_WORDS = 5
# Quote marks further apart than this are not paired.
MAX_QUOTATION_WORDS = 60
_QUOTED = 0.15
_TARGETED = 2.0
_REPORTED = 0.3
_DENIED = 0.5
_DECAY_PER_EDIT = 0.8

# Words may contain symbols, as in "st*pid". Quote marks are separate tokens.
_TOKEN_PATTERN = re.compile(rf"[^\W_]+(?:[@$*!][^\W_]+)*|[{QUOTE_MARKS}]")
# Each task caches up to this many bytes of non-matching words (about 30 MB in memory), then clears the cache.
_MAX_CACHE_BYTES = 2 * 2**20

# Prior: 1 word in 2,000 is abusive, and abusive words are 20 times rarer in non-toxic documents.
_PRIOR_LOG_ODDS = math.log(1 / 2000)
_NON_TOXIC_USE_RATE = 1 / 20
_MIN_TERM_WEIGHT = 0.1
# Select extra candidates so that words inflated by near duplicates do not displace abusive terms before rescoring.
_CANDIDATES_PER_TERM = 10
# Default coefficients when there are no labels. Fitted coefficients are regularized towards these.
_PRIOR_COEFFICIENTS = (-3.0, 3.0, 0.5)
_NEWTON_STEPS = 50


class Term(NamedTuple):
    # The probability that the term is abusive.
    weight: float
    # Weight multiplier for fuzzy matches. Low when benign words have a similar spelling.
    fuzzy_trust: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Mapping[str, Term]
    coefficients: Sequence[float] = _PRIOR_COEFFICIENTS


def train(
    documents: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    max_examples: int = 50_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Train a model on documents whose `doc_id` has a `toxic` label of 0 or 1, seeding the lexicon with `known_terms`.

    Up to `max_examples` labels are sampled by hash and broadcast, and the top `max_terms` words by weight form the
    lexicon. Texts are deduplicated and treated as toxic if any duplicate is labelled toxic. A word's toxic occurrences
    are also deduplicated by their two adjacent tokens, so near duplicates of a toxic text do not inflate the weights
    of its benign words. Rows missing an id, text or label are ignored. With no labels, the lexicon has only `known_terms`.
    """
    examples = materialize(
        documents.select("doc_id", "text")
        .join(F.broadcast(_sample_labels(labels, max_examples)), "doc_id")
        .filter(F.col("text").isNotNull())
        .groupBy(F.col("text").cast("binary").alias("text"))
        .agg(F.max("toxic").alias("toxic")),
        "toxicity_examples",
    )
    counts = examples.mapInArrow(
        _count_document_frequencies, "word string, n long, toxic long"
    )
    counts = materialize(
        counts.groupBy("word").agg(
            F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
        ),
        "word_uses",
    )
    toxic_rate = counts.agg((F.sum("toxic") + 1) / (F.sum("n") + 2)).first()[0] or 0.5
    candidates = frozenset(
        _estimate_term_weights(counts, toxic_rate, _CANDIDATES_PER_TERM * max_terms)
    )
    deduped_counts = _deduplicate_toxic_contexts(counts, examples, candidates)
    weights = _estimate_term_weights(deduped_counts, toxic_rate, max_terms) | {
        term.lower(): 1.0 for term in known_terms
    }
    fuzzy_trust = _estimate_fuzzy_trust(counts, list(weights), toxic_rate)
    lexicon = {
        term: Term(weight, fuzzy_trust.get(term, 1.0))
        for term, weight in weights.items()
    }
    return ToxicityModel(
        lexicon, _fit_logistic_regression(_with_evidence(examples, lexicon))
    )


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if `score` >= 0.5), computed over the full `text` without a shuffle.

    Also adds the weighted `evidence`, its `density` per 100 words and the distinct matched `terms`. A null or empty
    text has no evidence and scores the same as any text with no matches. Rows are scored independently, using only
    `text`. Existing columns with the added names are overwritten.
    """
    log_odds = sum(
        coefficient * feature
        for coefficient, feature in zip(model.coefficients, _features())
    )
    scored = _with_evidence(documents, model.lexicon).withColumn(
        "score", 1 / (1 + F.exp(-log_odds))
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    valid_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .select("doc_id", "toxic")
        .distinct()
    )
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53
    # Prefilter so that each task does not send `sample_size` rows to the single task that computes the top k.
    candidates = valid_labels.filter(
        sample_key < 2 * sample_size / max(valid_labels.count(), 1)
    )
    return candidates.orderBy(sample_key, "doc_id", "toxic").limit(sample_size)


def _tokenize(text: bytes | None) -> list[str]:
    return _TOKEN_PATTERN.findall(text.decode(errors="replace").lower()) if text else []


def _distinct_tokens(words: Iterable[bytes]) -> set[str]:
    """Return the distinct tokens in `words`. Tokens never span whitespace, so deduplicating words first loses none."""
    return set(_tokenize(b" ".join(words)))


def _count_document_frequencies(
    examples: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word's total and toxic document frequency per batch slice."""
    for batch in batches.slice_batches(examples, "text"):
        doc_freq, toxic_doc_freq = Counter(), Counter()
        for text, is_toxic in zip(
            batch["text"].to_pylist(), batch["toxic"].to_pylist()
        ):
            words = _distinct_tokens(set(text.split())).difference(QUOTE_MARKS)
            doc_freq.update(words)
            toxic_doc_freq.update(words if is_toxic else ())
        if doc_freq:
            toxic_counts = [toxic_doc_freq[word] for word in doc_freq]
            yield pa.record_batch(
                {
                    "word": list(doc_freq),
                    "n": list(doc_freq.values()),
                    "toxic": toxic_counts,
                }
            )


def _deduplicate_toxic_contexts(
    counts: DataFrame, examples: DataFrame, candidates: frozenset[str]
) -> DataFrame:
    """Recompute `counts` for `candidates`, deduplicating toxic texts by the tokens around each word's last occurrence."""

    def extract_contexts(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_batches(record_batches, "text"):
            contexts = set()
            for text in batch["text"].to_pylist():
                tokens = ["", *_tokenize(text), ""]
                last_positions = {
                    token: pos
                    for pos, token in enumerate(tokens)
                    if token in candidates
                }
                contexts.update(
                    (word, f"{tokens[pos - 1]} {tokens[pos + 1]}")
                    for word, pos in last_positions.items()
                )
            if contexts:
                yield pa.record_batch(list(zip(*contexts)), ["word", "neighbours"])

    contexts = examples.filter(F.col("toxic") == 1).mapInArrow(
        extract_contexts, "word string, neighbours string"
    )
    n_toxic = F.col("count")
    n_non_toxic = F.col("n") - F.col("toxic")
    context_counts = contexts.distinct().groupBy("word").count().join(counts, "word")
    return context_counts.select(
        "word", (n_toxic + n_non_toxic).alias("n"), n_toxic.alias("toxic")
    )


def _estimate_term_weights(
    counts: DataFrame, toxic_rate: float, max_terms: int
) -> dict[str, float]:
    """Return the top words with their posterior probability of being abusive rather than independent of the label."""
    toxic_log_ratio = math.log(
        (1 - _NON_TOXIC_USE_RATE * (1 - toxic_rate)) / toxic_rate
    )
    log_odds = (
        _PRIOR_LOG_ODDS
        + toxic_log_ratio * F.col("toxic")
        + math.log(_NON_TOXIC_USE_RATE) * (F.col("n") - F.col("toxic"))
    )
    weight = 1 / (1 + F.exp(-log_odds))
    top_terms = (
        counts.filter(weight >= _MIN_TERM_WEIGHT)
        .orderBy(log_odds.desc(), "word")
        .limit(max_terms)
    )
    return dict(top_terms.select("word", weight).collect())


def _estimate_fuzzy_trust(
    counts: DataFrame, terms: Sequence[str], toxic_rate: float
) -> dict[str, float]:
    """For each term with fuzzy matches in the examples, estimate how far their toxic rate exceeds the base rate."""

    @F.arrow_udf("string")
    def find_fuzzy_matches(word_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = LexiconAutomaton(terms)
        for batch in word_batches:
            matches = map(automaton.match, batch.to_pylist())
            yield pa.array(
                [match[1] if match and match[0] else None for match in matches],
                pa.string(),
            )

    precision = (F.sum("toxic") + 1) / (F.sum("n") + 1)
    fuzzy_trust = F.greatest((precision - toxic_rate) / (1 - toxic_rate), F.lit(0.0))
    return dict(
        counts.withColumn("term", find_fuzzy_matches("word"))
        .groupBy("term")
        .agg(fuzzy_trust)
        .collect()
    )


def _with_evidence(documents: DataFrame, lexicon: Mapping[str, Term]) -> DataFrame:
    result_type = pa.struct(
        [
            ("evidence", pa.float64()),
            ("density", pa.float64()),
            ("terms", pa.list_(pa.string())),
        ]
    )

    @F.arrow_udf("evidence double, density double, terms array<string>")
    def compute_evidence(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LexiconScanner(lexicon)
        for batch in text_batches:
            yield pa.array(
                [scanner.weigh(text.as_py() or b"") for text in batch], result_type
            )

    return columns.with_struct_fields(
        documents, compute_evidence(F.col("text").cast("binary"))
    )


class LexiconScanner:
    """Per-task lexicon scanner. Most texts have no matches, so it caches non-matching words and checks only new ones."""

    def __init__(
        self, lexicon: Mapping[str, Term], max_cache_bytes: int = _MAX_CACHE_BYTES
    ):
        self._lexicon = lexicon
        self._automaton = LexiconAutomaton(lexicon)
        self._harmless: set[bytes] = set()
        self._room = self._capacity = max_cache_bytes

    def weigh(self, text: bytes) -> tuple[float, float, list[str]]:
        """Return the weighted evidence in `text`, its density per 100 words, and the matched terms."""
        matches = self._hits(text)
        if not matches:
            return 0.0, 0.0, []
        tokens = _tokenize(text)
        quote_positions = [
            pos for pos, token in enumerate(tokens) if token in QUOTE_MARKS
        ]
        quote_boundaries = _pair_quote_marks(quote_positions)
        evidence_by_term: Counter[str] = Counter()
        for pos, token in enumerate(tokens):
            if token in matches:
                term, weight = matches[token]
                evidence_by_term[term] += weight * _context_score(
                    tokens, pos, quote_boundaries
                )
        evidence = evidence_by_term.total()
        return (
            evidence,
            100 * evidence / (len(tokens) - len(quote_positions)),
            sorted(evidence_by_term),
        )

    def _hits(self, text: bytes) -> dict[str, tuple[str, float]]:
        """Map each matching token in `text` to its lexicon term and its weight before context adjustment."""
        uncached_words = set(
            itertools.filterfalse(self._harmless.__contains__, text.split())
        )
        matches = {}
        for token in _distinct_tokens(uncached_words):
            if match := self._automaton.match(token):
                edit_distance, term = match
                entry = self._lexicon[term]
                weight = entry.weight * (
                    entry.fuzzy_trust * _DECAY_PER_EDIT**edit_distance
                    if edit_distance
                    else 1.0
                )
                if weight > 0:
                    matches[token] = term, weight
        if not matches:
            self._remember(uncached_words)
        return matches

    def _remember(self, words: set[bytes]) -> None:
        self._harmless |= words
        self._room -= sum(map(len, words))
        if self._room < 0:
            self._harmless, self._room = set(), self._capacity


def _pair_quote_marks(quote_positions: list[int]) -> list[int]:
    """Return the positions of opening and closing quote marks. Unpaired marks are skipped without affecting other pairs."""
    paired: list[int] = []
    for opening, closing in itertools.pairwise(quote_positions):
        if closing - opening <= MAX_QUOTATION_WORDS and opening not in paired[-1:]:
            paired += opening, closing
    return paired


def _context_score(tokens: list[str], pos: int, quote_boundaries: list[int]) -> float:
    """Return the weight multiplier for the match at `pos`, based on the surrounding tokens and whether it is quoted."""
    before = tokens[max(pos - CONTEXT_WORDS, 0) : pos]
    after = tokens[pos + 1 : pos + 1 + CONTEXT_WORDS]
    is_quoted = bisect.bisect(quote_boundaries, pos) % 2 == 1
    cues = (
        (_QUOTED, is_quoted),
        (
            _TARGETED,
            not is_quoted and not SECOND_PERSON_WORDS.isdisjoint(before + after),
        ),
        (_REPORTED, not REPORTING_WORDS.isdisjoint(before + after)),
        (_DENIED, not NEGATION_WORDS.isdisjoint(before)),
    )
    return math.prod(factor for factor, present in cues if present)


def _features() -> list[Column]:
    return [F.lit(1.0), F.log1p("evidence"), F.log1p("density")]


def _fit_logistic_regression(examples: DataFrame) -> tuple[float, ...]:
    """Fit a logistic regression on features binned by rounding. There is at most one bin per example."""
    rounded_features = [
        F.round(feature, 2).alias(f"feature_{i}")
        for i, feature in enumerate(_features())
    ]
    bin_rows = (
        examples.groupBy(*rounded_features).agg(F.count("*"), F.sum("toxic")).collect()
    )
    bins = np.array(sorted(bin_rows), dtype=float).reshape(
        -1, len(rounded_features) + 2
    )
    features = bins[:, :-2]
    bin_sizes = bins[:, -2]
    toxic_counts = bins[:, -1]
    coefficients = prior = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(_NEWTON_STEPS):
        probabilities = 1 / (1 + np.exp(-features @ coefficients))
        gradient = (
            features.T @ (bin_sizes * probabilities - toxic_counts)
            + coefficients
            - prior
        )
        hessian = (
            features.T * bin_sizes * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(np.abs(step).max(), 1)
    return tuple(coefficients.tolist())
