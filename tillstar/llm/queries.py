"""Queries that run each corpus operator on a data directory with production settings, plus SQL equivalents where possible."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar import storage
from tillstar.errors import SourceUnavailableError
from tillstar.llm import (
    columns,
    decontamination,
    language,
    likelihood,
    mixing,
    near_duplicates,
    quality,
    tables,
    token_counts,
    toxicity,
    urls,
)

CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

URL_RULES = (
    urls.UrlRule(urls.BLOCK, "net", "/"),
    urls.UrlRule(urls.ALLOW, "example.net", "/en/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/de/"),
    urls.UrlRule(urls.ALLOW, "org", "/fr/"),
)

MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_REPEATS = 2

_LOWER_CASE_SQL = (
    f"translate({{}}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_WORDS_SQL = f"regexp_extract_all(coalesce(text, ''), '{columns.WORD_PATTERN}')"
_LOWER_WORDS_SQL = f"regexp_extract_all(coalesce({_LOWER_CASE_SQL.format('text')}, ''), '{columns.WORD_PATTERN}')"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the cutoffs calibrated for its language."""
    documents = tables.read(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    metrics = storage.materialize(
        quality.add_quality_metrics(documents).drop("text"), "quality_measures"
    )
    calibration = quality.calibrate_cutoffs(
        metrics.join(tables.read(spark, data_dir, "labels"), "doc_id")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.apply_quality_rules(metrics, calibration).select(
        "doc_id", *count_cols, "base_failed", "kept", "broken_rules"
    )


QUALITY_COUNTS_SQL = f"""
WITH parts AS (
    SELECT doc_id, {_WORDS_SQL} AS words, len(regexp_extract_all(coalesce(text, ''), '{quality.SYMBOL_PATTERN}')) AS n_symbols,
        [line FOR line IN split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '{columns.WORD_PATTERN}')] AS lines
    FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS phrase
    FROM places WINDOW own AS (PARTITION BY doc_id ORDER BY place)),
twins AS (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
repeats AS (SELECT doc_id, count(DISTINCT place + range) AS covered FROM twins, range(3) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN repeats USING (doc_id)
"""


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries built from the 80% training split."""
    documents = tables.read(spark, data_dir, "documents")
    held_out = columns.held_out(CLASSIFIER_FOLDS)
    predictions = language.identify_language(
        documents, language.train_dictionaries(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected"
    )


def cached_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context length. Each call starts with an empty cache."""
    if "TOKENIZER_DIR" not in os.environ:
        raise SourceUnavailableError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    tokenizer_file = token_counts.TokenizerFile.load(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), by_word=True
    )
    documents = tables.read(spark, data_dir, "documents")
    cache_dir = storage.unique_scratch_path(spark, "token_cache")
    counts = token_counts.count_tokens(documents, tokenizer_file, cache_dir)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability using a model fitted to the labels of the 80% training split."""
    documents = tables.read(spark, data_dir, "documents")
    held_out = columns.held_out(CLASSIFIER_FOLDS)
    model = toxicity.train(
        documents, tables.read(spark, data_dir, "labels").filter(~held_out)
    )
    scored = toxicity.score(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "evidence"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by URL rule. If no rule matches, block it when its path template has mostly thin content."""
    pages = tables.read(spark, data_dir, "pages")
    return urls.classify_urls(
        pages.withColumn("is_bad", urls.is_thin_content("html")), URL_RULES
    )


URL_RULE_MATCHES_SQL = f"""
WITH rules(verdict, rule_host, rule_path) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}),
found AS (SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS of FROM pages),
parsed AS (SELECT page_id, {_LOWER_CASE_SQL.format("of.host")} AS host, of.path AS path FROM found)
SELECT page_id, host, path, max_by(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parsed LEFT JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
GROUP BY ALL
"""


def plan_production_mix(document_sizes: DataFrame) -> DataFrame:
    """Plan the production mix: a budget of 1.5x the corpus, weights of 3:1:2 and at most two copies of each document."""
    return mixing.plan_mix(
        document_sizes,
        mixing.round_robin_weights(MIX_WEIGHTS),
        [MIX_BUDGET],
        MIX_MAX_REPEATS,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the production mix samples from each document."""
    documents = tables.read(spark, data_dir, "documents")
    sizes = storage.materialize(
        mixing.add_sampling_columns(documents).select(
            "doc_id", "source", "size", "draw"
        ),
        "sizes",
    )
    mixed = mixing.apply_mix(sizes, plan_production_mix(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item, allowing up to 2 of 13 words to differ."""
    documents = tables.read(spark, data_dir, "documents")
    overlaps = decontamination.find_overlaps(
        documents, tables.read(spark, data_dir, "benchmark")
    )
    return decontamination.flag_documents(documents, overlaps)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a hidden Markov model fitted to the 90% training split."""
    documents = tables.read(spark, data_dir, "documents")
    held_out = columns.held_out(LANGUAGE_MODEL_FOLDS)
    scores = likelihood.score_documents(documents.withColumn("training", ~held_out))
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, which share 80% of their word pairs, and whether it is the one kept."""
    documents = tables.read(spark, data_dir, "documents")
    return near_duplicates.find_duplicate_groups(
        documents, near_duplicates.SimilaritySettings(shingle_words=2)
    )


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_LOWER_WORDS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', unnest(words[:greatest(len(words) - 1, 1)]), unnest(words[2:])) AS shingle
    FROM texts),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id, other.doc_id AS partner FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 80 * (one.n_shingles + other.n_shingles - count(*))),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT partner, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
