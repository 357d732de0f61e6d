"""Builders for small test corpora. All texts, addresses and conversations in these tests are synthetic."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

_SYLLABLES = {
    "ka": "ka ki ko ku ta ti to na ni no ma mi sa su",
    "vr": "vrel zorg brux grön schp oerd wulf dräx hjel frey plüm yrt",
    "ei": "éa eio oué lli aë quo hée oiu cée dé bla rhy",
}
_VOCABULARIES = {
    lang: ["".join(parts) for parts in itertools.product(syllables.split(), repeat=3)]
    for lang, syllables in _SYLLABLES.items()
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "One  two\n",
    "É é\u00a0e\u0301\u2003İß \x1c\x85 𝔘 🌿\x00",
    "a a a a",
    "x y z\nx y z\n \n \nx y z\r\n#*$%&|<>",
    "12 34 !?",
]


def prose(seed: int, words: int = 80, lang: str = "ka") -> str:
    """Generate random text in one of three synthetic languages: 'ka', 'vr' or 'ei'."""
    return " ".join(Random(seed).choices(_VOCABULARIES[lang], k=words))


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    words = text.split()
    for position in positions:
        words[position] = f"other{tag}x{position}"
    return " ".join(words)


def rows(spark: SparkSession, schema: str, data: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema or a table name in `SCHEMAS`. Omitted trailing columns default to null."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(struct.fieldNames(), row)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return rows(spark, "documents", enumerate(texts))


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns(dict.fromkeys(column_names.split(), F.lit("clash")))
