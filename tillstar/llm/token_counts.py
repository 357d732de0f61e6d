"""Token counting with a persistent cache, so each distinct text is encoded only once per tokenizer version."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar import storage
from tillstar.errors import InvalidRequestError
from tillstar.llm import batches, columns, selection
from tillstar.operators.skew import lookup_join

_LIBRARY_BY_EXTENSION = {".json": tokenizers, ".model": sentencepiece}
_CACHE_SCHEMA = "content_digest binary, n_tokens long"
_WORDS_PER_CALL = 256
# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"
# Texts whose per-word and full-text counts differ if a tokenizer preserves whitespace or merges across it.
_SPACING_PROBES = [
    "one of the  two\tthree\n\nfour ",
    " It's 12 , isn't it ?\r\n",
    "é ́x\x0b\x0cy",
    " ",
]


@dataclass(frozen=True)
class TokenizerFile:
    """A serialized tokenizer. Its content is shipped with the job, so executors do not need a local copy of the file."""

    content: bytes = field(repr=False)
    suffix: str
    by_word: bool = False

    @classmethod
    def load(cls, path: str, by_word: bool = False) -> TokenizerFile:
        """Load a Hugging Face tokenizers `.json` file or a SentencePiece `.model` file.

        Set `by_word` for a `.json` tokenizer that splits on whitespace and discards it. Texts that differ only in
        whitespace then share a cache entry, and each distinct word in a batch is encoded once, which is several times
        faster. Raises `InvalidRequestError` if the setting changes the token count of any probe text.
        """
        file = Path(path)
        if file.suffix not in _LIBRARY_BY_EXTENSION:
            raise InvalidRequestError(
                f"{path} is neither a .json nor a .model tokenizer"
            )
        tokenizer_file = cls(file.read_bytes(), file.suffix, by_word)
        if by_word:
            probes = pa.array(_SPACING_PROBES)
            reference = cls(tokenizer_file.content, file.suffix)
            if file.suffix != ".json" or tokenizer_file.counter()(
                probes
            ) != reference.counter()(probes):
                raise InvalidRequestError(f"{path} cannot count word by word")
        return tokenizer_file

    @property
    def digest(self) -> str:
        """Hash of everything that can affect a token count: the file, library version and normalization mode."""
        metadata = f"{self.suffix} {_LIBRARY_BY_EXTENSION[self.suffix].__version__} by_word={self.by_word}\n"
        return hashlib.sha256(metadata.encode() + self.content).hexdigest()

    def normalize(self, text: Column | str) -> Column:
        """Normalize `text` to a canonical form with the same token count."""
        text = F.make_valid_utf8(columns.null_to_empty(text))
        return (
            F.trim(F.regexp_replace(text, _IRREGULAR_WHITESPACE, " "))
            if self.by_word
            else text
        )

    def counter(self) -> Callable[[pa.Array], list[int]]:
        """Return a function that counts tokens per text, without special tokens, truncation or padding."""
        if self.suffix == ".model":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [len(processor.encode(text.as_py())) for text in texts]
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self.by_word:
            return lambda texts: _count_by_word(tokenizer, texts)
        return lambda texts: [
            len(tokenizer.encode(text.as_py(), add_special_tokens=False))
            for text in texts
        ]


def _count_by_word(tokenizer: tokenizers.Tokenizer, texts: pa.Array) -> list[int]:
    words, text_indices = batches.split_words(texts)
    encoded_words = words.dictionary_encode()
    tokens_per_word = np.zeros(len(encoded_words.dictionary))
    for start in range(0, len(tokens_per_word), _WORDS_PER_CALL):
        chunk = encoded_words.dictionary.slice(start, _WORDS_PER_CALL).to_pylist()
        word_ids = tokenizer.encode(
            chunk, is_pretokenized=True, add_special_tokens=False
        ).word_ids
        tokens_per_word[start : start + len(chunk)] = np.bincount(
            np.array(word_ids, dtype=np.int64), minlength=len(chunk)
        )
    return (
        np.bincount(
            text_indices, tokens_per_word[encoded_words.indices.to_numpy()], len(texts)
        )
        .astype(np.int64)
        .tolist()
    )


class TokenCountCache:
    """Token count cache for one tokenizer version, in a directory that can be shared across versions and jobs.

    Each append writes to a new subdirectory, so concurrent jobs never conflict and a failed job cannot corrupt the cache.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizer_file: TokenizerFile):
        self._spark = spark
        self._path = f"{folder}/tokenizer_digest={tokenizer_file.digest}"
        storage.make_folder(spark, self._path)

    def entries(self) -> DataFrame:
        """Read all cached counts. Concurrent jobs may have written duplicate entries."""
        return (
            self._spark.read.schema(_CACHE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(self._path)
        )

    def append(self, counts: DataFrame) -> None:
        storage.writer(counts).save(
            f"{self._path}/batch={storage.unique_name('counts')}"
        )


def count_tokens(
    documents: DataFrame, tokenizer_file: TokenizerFile, cache_dir: str
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for the full `text` of each document.

    Each distinct uncached text is encoded once and its count appended to the cache; all counts are then read from the
    cache. Only digests are shuffled to find cache misses. Each miss is encoded from the document with the lowest id,
    which `selection` filters for at scan time.

    A null text is treated as empty and has no tokens. Returns one row per input row, including duplicate rows and null
    ids. Other columns are ignored.
    """
    cache = TokenCountCache(documents.sparkSession, cache_dir, tokenizer_file)
    contents = documents.select(
        "doc_id",
        F.octet_length(columns.null_to_empty("text")).cast("long").alias("n_bytes"),
        tokenizer_file.normalize("text").alias("content"),
    ).withColumn("content_digest", F.unhex(F.sha2("content", 256)))
    digests = storage.materialize(contents.drop("content"), "content_digests")
    unique_digests = digests.groupBy("content_digest").agg(
        F.min("doc_id").alias("doc_id")
    )
    misses = storage.materialize(
        unique_digests.join(cache.entries(), "content_digest", "left_anti"),
        "cache_misses",
    )
    if not misses.isEmpty():
        cache.append(
            _encode(
                _get_uncached_contents(
                    contents, misses, selection.find_duplicate_ids(digests)
                ),
                tokenizer_file,
            )
        )
    cached_counts = cache.entries().dropDuplicates(["content_digest"])
    document_counts = lookup_join(
        digests, cached_counts, ["content_digest"], "left", unique_column="doc_id"
    )
    return document_counts.select("doc_id", "n_bytes", "n_tokens")


def _get_uncached_contents(
    contents: DataFrame, misses: DataFrame, duplicate_ids: DataFrame
) -> DataFrame:
    """Return one row of `contents` per cache miss. Only rows with duplicate ids are shuffled to match them by digest."""
    if duplicate_ids.isEmpty():
        return selection.semi_join_ids(contents, misses)
    ambiguous, unambiguous = selection.split(misses, duplicate_ids)
    deduped = selection.semi_join_ids(contents, ambiguous).dropDuplicates(
        ["content_digest"]
    )
    return selection.semi_join_ids(contents, unambiguous).unionByName(
        deduped.join(ambiguous, "content_digest", "left_semi")
    )


def _encode(contents: DataFrame, tokenizer_file: TokenizerFile) -> DataFrame:
    tokenizer_broadcast = contents.sparkSession.sparkContext.broadcast(
        tokenizer_file.content
    )
    suffix = tokenizer_file.suffix
    by_word = tokenizer_file.by_word

    def encode_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        token_counter = TokenizerFile(
            tokenizer_broadcast.value, suffix, by_word
        ).counter()
        for batch in batches.slice_batches(record_batches, "content"):
            counts = pa.array(token_counter(batch["content"]), pa.int64())
            yield pa.record_batch(
                {"content_digest": batch["content_digest"], "n_tokens": counts}
            )

    return contents.select("content_digest", "content").mapInArrow(
        encode_partition, _CACHE_SCHEMA
    )
