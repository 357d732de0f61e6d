"""Compression-based language identification: a text compresses best with a dictionary of its own language."""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.errors import InvalidRequestError
from tillstar.llm import columns

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_COMPRESSION_LEVEL = 5
# Compress in blocks; otherwise back-references within a long text would outweigh the effect of any dictionary.
_BLOCK_BYTES = 1024
# Padding prevents poorly compressible blocks from being stored raw, which would give every language the same size.
_PADDING = bytes(32)
# Case, line breaks, digits and punctuation carry little information about the language.
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t\n\r".encode(), f"{string.ascii_lowercase}   ".encode()
)
_IGNORED_BYTES = (string.digits + string.punctuation).encode()
# Softmax temperature: this many extra compressed bytes scale a language's likelihood by 1/e.
_BYTES_PER_NAT = 2.0

_RESULT_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("margin", pa.float64())]
)


def train_dictionaries(
    documents: DataFrame,
    excerpts: int = 256,
    excerpt_chars: int = 256,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a raw-content Zstandard dictionary for each `lang` from a bounded sample of its texts.

    Texts are hashed into `excerpts` buckets per language. The text with the lowest hash in each bucket contributes one
    excerpt, at an offset also derived from the hash. As a result, duplicates count once, a dominant language is spread
    across many tasks, and the output is independent of partitioning. Rows with no language or no letters are skipped.

    Raises `InvalidRequestError` if there are more than `max_languages` languages, which bounds the data collected and
    broadcast.
    """
    text_hash = F.xxhash64("text")
    start = (
        F.pmod(
            F.shiftright(text_hash, 32),
            F.greatest(F.length("text") - excerpt_chars, F.lit(0)) + 1,
        )
        + 1
    )
    excerpt = F.substring("text", start.cast("int"), F.lit(excerpt_chars)).cast(
        "binary"
    )
    sample = (
        documents.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
        .select("lang", text_hash.alias("draw"), excerpt.alias("excerpt"))
        .groupBy("lang", F.pmod("draw", F.lit(excerpts)).alias("slot"))
        .agg(F.min_by("excerpt", "draw").alias("excerpt"))
        .orderBy("lang", "slot")
        .take(max_languages * excerpts + 1)
    )
    excerpts_by_language: dict[str, list[bytes]] = {}
    for row in sample:
        excerpts_by_language.setdefault(row.lang, []).append(
            _normalize_text(bytes(row.excerpt))
        )
    if len(excerpts_by_language) > max_languages:
        raise InvalidRequestError(
            f"the documents name more than {max_languages} languages"
        )
    return {
        language: b" ".join(texts) for language, texts in excerpts_by_language.items()
    }


def identify_language(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Compress each full `text` with every dictionary and add these prediction columns, without a shuffle:

    - `lang_pred`: the language with the smallest compressed size, with ties broken by name;
    - `score`: its likelihood, normalized across languages, from 0 to 1;
    - `margin`: the relative reduction in compressed size compared with the runner-up;
    - `rejected`: whether the margin is below `min_margin`, e.g. for mixed-language text or an unknown language.

    Null texts and texts without letters are labelled 'und', score 0 and are rejected. With fewer than two dictionaries
    there is no runner-up, so no other text is rejected; with no dictionaries, every text is 'und'. Each row is
    classified independently, using only `text`. Existing columns with the same names are replaced.
    """
    languages = sorted(dictionaries)
    broadcast = documents.sparkSession.sparkContext.broadcast(
        [dictionaries[language] for language in languages]
    )

    @F.arrow_udf("lang_pred string, score double, margin double")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [_make_compressor(content) for content in broadcast.value]
        for texts in batches:
            yield pa.array(
                [_classify(text.as_py(), languages, compressors) for text in texts],
                _RESULT_TYPE,
            )

    text_bytes = F.when(F.col("text").rlike(_LETTER), F.col("text").cast("binary"))
    return columns.with_struct_fields(documents, classify(text_bytes)).withColumn(
        "rejected", F.col("margin") < min_margin
    )


def _normalize_text(text: bytes) -> bytes:
    return text.translate(_NORMALIZATION_TABLE, _IGNORED_BYTES).replace(b"  ", b" ")


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=dictionary, write_content_size=False
    )


def _classify(
    text: bytes | None,
    languages: Sequence[str],
    compressors: Sequence[zstandard.ZstdCompressor],
) -> tuple[str, float, float]:
    if text is None:
        return UNDETERMINED, 0.0, 0.0
    if len(languages) < 2:
        return (languages[0], 1.0, 1.0) if languages else (UNDETERMINED, 0.0, 1.0)
    cleaned = _normalize_text(b" %b " % text)
    blocks = [
        cleaned[start : start + _BLOCK_BYTES] + _PADDING
        for start in range(0, len(cleaned), _BLOCK_BYTES)
    ]
    sizes = np.array(
        [
            sum(len(compressor.compress(block)) for block in blocks)
            for compressor in compressors
        ]
    )
    best, second_best = np.argsort(sizes, kind="stable")[:2]
    score = 1 / np.exp((sizes[best] - sizes) / _BYTES_PER_NAT).sum()
    return languages[best], score, 1 - sizes[best] / sizes[second_best]
