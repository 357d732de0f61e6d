"""Score documents with a hidden Markov language model trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words followed by an end token. The hidden states emit one symbol per
frequent token and one shared symbol for all rare tokens. Given that symbol, a rare token's probability depends only on
its corpus count, not on the state. The model therefore covers the full vocabulary while only a bounded part of it is
broadcast. The remaining counts come from a join, which has no hot keys because those tokens are rare.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.errors import InvalidRequestError
from tillstar.llm import batches, columns
from tillstar.llm.markov import HiddenMarkovModel
from tillstar.operators.skew import lookup_join
from tillstar.storage import materialize

# Words never contain a newline, so this cannot collide with one.
END_TOKEN = "\n"
# Additive smoothing, applied to every token and to one extra out-of-vocabulary token.
PSEUDO_COUNT = 0.1

_CLASSES_PER_DOUBLING = 8
_SYMBOL_DTYPE = np.dtype("<u2")
# Training splits texts into segments to bound memory use in the backward pass. Scoring uses the full text.
_SEGMENT_TOKENS = 256
_TRAINING_SLICE_BYTES = 2**20
_ENCODED_SCHEMA = (
    "doc_id long, training boolean, symbols binary, n_listed long, listed_log_counts double, rare_log_counts double,"
    " n_rare long, unlisted array<string>"
)


@dataclass(frozen=True)
class ModelSettings:
    states: int = 8
    # Number of Baum-Welch iterations over the full training set.
    iterations: int = 3
    # Maximum number of tokens with a dedicated symbol, and the minimum count needed to get one.
    max_symbols: int = 30_000
    min_symbol_count: int = 3
    # Maximum number of token counts to broadcast rather than join. Affects the query plan, not the results.
    max_listed: int = 250_000
    # Training is warm-started on a sample of about this many documents, using one segment from each.
    starting_documents: int = 2_000
    starting_iterations: int = 15
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0
            <= self.max_symbols
            <= min(self.max_listed, np.iinfo(_SYMBOL_DTYPE).max)
        ):
            raise InvalidRequestError(
                "max_symbols may exceed neither max_listed nor 65,535"
            )


@dataclass(frozen=True)
class Vocabulary:
    """Training token counts. `listed` holds the most frequent tokens, sorted by descending count, for broadcasting."""

    counts: DataFrame
    total: int
    distinct: int
    listed: pa.Table
    # Listed tokens before this index have dedicated symbols. All other tokens map to this symbol.
    rare_symbol: int

    @property
    def symbol_masses(self) -> np.ndarray:
        """The smoothed count of each symbol."""
        top_counts = self.listed["count"].to_numpy()[: self.rare_symbol]
        rare_mass = (
            self.total
            - top_counts.sum()
            + PSEUDO_COUNT * (self.distinct - self.rare_symbol + 1)
        )
        return np.append(top_counts + PSEUDO_COUNT, rare_mass)


def score_documents(
    documents: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the rows where `training` is true, then score the full text of every row.

    Reads `doc_id`, `text` and `training`; other columns are ignored. Returns `doc_id`, `n_tokens`, `n_known` (tokens
    seen in training), `train_tokens`, `base_score` (log10 probability under a smoothed unigram model) and `score`
    (exact log10 probability under the hidden Markov model).

    Null text is treated as empty and yields only the end token. Duplicate rows and rows with null IDs are counted and
    scored like any other. With no training rows, every token is out of vocabulary and all scores are 0.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"),
        columns.null_to_empty("text").alias("text"),
        F.col("training").cast("boolean"),
    )
    vocabulary = build_vocabulary(texts.filter("training"), settings)
    encoded = encode(texts, vocabulary)
    return score(
        encoded, vocabulary, train(encoded.filter("training"), vocabulary, settings)
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens of `texts` in order, and the index of the text each token came from."""
    words, text_idx = batches.split_words(pc.ascii_lower(texts))
    text_idx = np.concatenate([text_idx, np.arange(len(texts))])
    order = np.argsort(text_idx, kind="stable")
    return (
        pa.concat_arrays([words, pa.array([END_TOKEN] * len(texts), words.type)]).take(
            order
        ),
        text_idx[order],
    )


def build_vocabulary(texts: DataFrame, settings: ModelSettings) -> Vocabulary:
    def count_tokens(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_batches(batch_iter, "text"):
            yield pa.record_batch(
                _tokenize(batch["text"])[0].value_counts().flatten(), ["token", "count"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "token string, count long"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        "token_counts",
    )
    # Select the top tokens in whole log-scale count buckets. A small histogram finds them without a global sort.
    count_bucket = F.floor(_CLASSES_PER_DOUBLING * F.log2("count"))
    histogram = sorted(
        counts.groupBy(count_bucket).agg(F.count("*"), F.sum("count")).collect(),
        reverse=True,
    )
    buckets, sizes, totals = np.array(histogram, dtype=np.int64).reshape(-1, 3).T
    cum_sizes = np.cumsum(sizes)
    top_tokens = counts.filter(
        count_bucket.isin(buckets[cum_sizes <= settings.max_listed].tolist())
    ).toArrow()
    top_tokens = top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
    n_frequent = (top_tokens["count"].to_numpy() >= settings.min_symbol_count).sum()
    n_symbols = min(
        n_frequent, cum_sizes[cum_sizes <= settings.max_symbols].max(initial=0)
    )
    return Vocabulary(
        counts, int(totals.sum()), int(sizes.sum()), top_tokens, int(n_symbols)
    )


def encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Materialize each text as two-byte symbols, with sums over its listed tokens and the raw `unlisted` tokens."""
    vocab_bc = texts.sparkSession.sparkContext.broadcast(vocabulary.listed)
    rare_symbol = vocabulary.rare_symbol

    def encode_batches(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        listed = vocab_bc.value
        log_counts = np.append(np.log10(listed["count"].to_numpy() + PSEUDO_COUNT), 0.0)
        for batch in batches.slice_batches(batch_iter, "text"):
            tokens, text_idx = _tokenize(batch["text"])
            ranks = (
                pc.index_in(tokens, listed["token"]).fill_null(len(listed)).to_numpy()
            )
            is_listed, is_rare, bounds = (
                ranks < len(listed),
                ranks >= rare_symbol,
                batches.offsets(text_idx, len(batch)),
            )
            symbols = np.minimum(ranks, rare_symbol).astype(_SYMBOL_DTYPE)
            token_stats = {
                "n_listed": is_listed,
                "listed_log_counts": log_counts[ranks],
                "rare_log_counts": log_counts[ranks] * is_rare,
                "n_rare": is_rare,
            }
            unlisted = batches.offsets(text_idx[~is_listed], len(batch)), tokens.filter(
                ~is_listed
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "training": batch["training"],
                    "symbols": [
                        sequence.tobytes()
                        for sequence in np.split(symbols, bounds[1:-1])
                    ],
                    **{
                        name: np.add.reduceat(values, bounds[:-1])
                        for name, values in token_stats.items()
                    },
                    "unlisted": pa.ListArray.from_arrays(*unlisted),
                }
            )

    # `row_no` is unique even for duplicate rows. Materializing keeps it stable across task retries.
    encoded = texts.mapInArrow(encode_batches, _ENCODED_SCHEMA).withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    return materialize(encoded, "encoded_texts")


def _unpack_sequences(sequences: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array(
        [len(sequence) // _SYMBOL_DTYPE.itemsize for sequence in sequences],
        dtype=np.int64,
    )
    return np.frombuffer(b"".join(sequences), _SYMBOL_DTYPE), lengths


def train(
    encoded: DataFrame, vocabulary: Vocabulary, settings: ModelSettings
) -> HiddenMarkovModel:
    """Fit the model with Baum-Welch, summing expected counts per partition and then aggregating by matrix row."""
    frequencies = vocabulary.symbol_masses / vocabulary.symbol_masses.sum()
    model = HiddenMarkovModel.random(frequencies, settings.states, settings.seed)
    sample = _unpack_sequences(
        _sample_initial_segments(encoded, settings.starting_documents)
    )
    for _ in range(settings.starting_iterations):
        model = HiddenMarkovModel.from_counts(
            model.expected_counts(*sample), frequencies
        )
    for _ in range(settings.iterations):
        model = HiddenMarkovModel.from_counts(
            expected_counts(encoded, model), frequencies
        )
    return model


def _sample_initial_segments(encoded: DataFrame, sample_size: int) -> list[bytes]:
    sample_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "symbols"), 11)
    width = _SEGMENT_TOKENS * _SYMBOL_DTYPE.itemsize
    start = F.pmod(sample_hash, F.ceil(F.length("symbols") / width)) * width + 1
    oversampled = encoded.filter(
        sample_hash / 2**53 < 2 * sample_size / max(encoded.count(), 1)
    )
    segments = oversampled.select(
        sample_hash.alias("draw"),
        F.substring("symbols", start.cast("int"), F.lit(width)),
    )
    return [bytes(segment) for _, segment in segments.orderBy("draw").take(sample_size)]


def expected_counts(encoded: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    """Sum the expected counts over all `encoded` texts. Only a model-sized result is collected to the driver."""
    state_cols = [f"state_{i}" for i in range(len(model.start))]
    shape = (1 + len(state_cols) + len(model.emission), len(state_cols))
    model_bc = encoded.sparkSession.sparkContext.broadcast(
        (model.start, model.transition, model.emission)
    )
    width = _SEGMENT_TOKENS * _SYMBOL_DTYPE.itemsize

    def sum_counts(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = HiddenMarkovModel(*model_bc.value)
        counts = np.zeros(shape)
        for batch in batches.slice_batches(
            batch_iter, "symbols", _TRAINING_SLICE_BYTES
        ):
            sequences = batch["symbols"].to_pylist()
            segments = [
                seq[start : start + width]
                for seq in sequences
                for start in range(0, len(seq), width)
            ]
            counts += local_model.expected_counts(*_unpack_sequences(segments))
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T], ["entry", *state_cols]
        )

    schema = ", ".join(["entry long", *(f"{name} double" for name in state_cols)])
    aggregated = (
        encoded.select("symbols")
        .mapInArrow(sum_counts, schema)
        .groupBy("entry")
        .sum(*state_cols)
        .toArrow()
    )
    model_bc.unpersist()
    row_idx, *state_counts = (column.to_numpy() for column in aggregated.columns)
    totals = np.zeros(shape)
    totals[row_idx] = np.column_stack(state_counts)
    return totals


def score(
    encoded: DataFrame, vocabulary: Vocabulary, model: HiddenMarkovModel
) -> DataFrame:
    model_bc = encoded.sparkSession.sparkContext.broadcast(
        (model.start, model.transition, model.emission)
    )

    @F.arrow_udf("double")
    def score_sequences(seqs: pa.Array) -> pa.Array:
        return pa.array(
            HiddenMarkovModel(*model_bc.value).log10_likelihoods(
                *_unpack_sequences(seqs.to_pylist())
            )
        )

    unlisted_tokens = encoded.select("row_no", F.explode("unlisted").alias("token"))
    unlisted_stats = (
        lookup_join(
            unlisted_tokens, vocabulary.counts, ["token"], unique_column="row_no"
        )
        .groupBy("row_no")
        .agg(
            F.count("*").alias("n_joined"),
            F.sum(F.log10(F.col("count") + PSEUDO_COUNT)).alias("joined_log_counts"),
        )
    )
    n_tokens = (F.length("symbols") / _SYMBOL_DTYPE.itemsize).cast("long")
    scored = encoded.withColumns(
        {"n_tokens": n_tokens, "symbols_score": score_sequences("symbols")}
    )
    masses = vocabulary.symbol_masses
    n_known = F.col("n_listed") + F.col("n_joined")
    unlisted_log_counts = F.col("joined_log_counts") + (
        F.col("n_tokens") - n_known
    ) * math.log10(PSEUDO_COUNT)
    base_score = (
        F.col("listed_log_counts")
        + unlisted_log_counts
        - F.col("n_tokens") * math.log10(masses.sum())
    )
    rare_score = (
        F.col("rare_log_counts")
        + unlisted_log_counts
        - F.col("n_rare") * math.log10(masses[-1])
    )
    return (
        scored.join(unlisted_stats, "row_no", "left")
        .fillna(0, ["n_joined", "joined_log_counts"])
        .select(
            "doc_id",
            "n_tokens",
            n_known.alias("n_known"),
            F.lit(vocabulary.total).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            (F.col("symbols_score") + rare_score).alias("score"),
        )
    )
