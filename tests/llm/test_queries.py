"""Tests for the built-in corpus queries on sample tables, against reference SQL where possible and labels otherwise."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    values,
)
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, rows
from tillstar import storage
from tillstar.llm import columns, quality, queries, tables

QUALITY_COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@pytest.fixture(scope="module")
def odd_corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    make_documents(spark, EDGE_CASE_TEXTS * 2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    rows(spark, "labels", [(1, None, None)]).write.parquet(f"{data_dir}/labels.parquet")
    urls = [
        None,
        "",
        "x.net/",
        "a://X.NET",
        "a://x.net/",
        "a://b.example.net/en/?q",
        "a://example.org/fr/#a",
    ]
    rows(spark, "pages", enumerate(urls)).write.parquet(f"{data_dir}/pages.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def texts(spark, sample_dir):
    return dict(values(tables.read(spark, sample_dir, "documents"), "doc_id", "text"))


def fraction_matching(df, condition):
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus_dir"])
@pytest.mark.parametrize(
    ("query", "compared", "sql"),
    [
        (queries.quality_verdicts, QUALITY_COUNT_COLUMNS, queries.QUALITY_COUNTS_SQL),
        (
            queries.url_verdicts,
            ("page_id", "host", "path", "rule"),
            queries.URL_RULE_MATCHES_SQL,
        ),
        (queries.near_duplicate_groups, "*", queries.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["quality", "urls", "near duplicates"],
)
def test_query_matches_reference_sql(spark, request, folder, query, compared, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir).select(*compared), sql, data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.url_verdicts,
        queries.source_mix,
        queries.benchmark_contamination,
    ],
)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_dir, monkeypatch, query
):
    plans, original_store = [], storage.store

    def record_and_store(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return original_store(df, *args, **kwargs)

    monkeypatch.setattr(storage, "store", record_and_store)
    plans.append(get_physical_plan(query(spark, sample_dir)))
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        if keyword in "".join(plans)
    ]


def test_quality_verdicts_match_labels(spark, sample_dir):
    result_df = queries.quality_verdicts(spark, sample_dir).join(
        tables.read(spark, sample_dir, "labels"), "doc_id"
    )
    assert (
        fraction_matching(result_df.where("NOT base_failed"), "kept = (quality = 1)")
        > 0.98
    )


def test_quality_cutoffs_meet_false_rejection_bound_on_held_out_labels(
    spark, large_dir
):
    labelled_df = tables.read(spark, large_dir, "documents").join(
        tables.read(spark, large_dir, "labels"), "doc_id"
    )
    metrics_df = storage.materialize(
        quality.add_quality_metrics(labelled_df).drop("text")
    )
    is_held_out = columns.held_out(3)
    result_df = quality.apply_quality_rules(
        metrics_df.where(is_held_out),
        quality.calibrate_cutoffs(metrics_df.where(~is_held_out)),
    ).where("NOT base_failed")
    recall_df = (
        result_df.where("quality = 1")
        .groupBy("lang")
        .agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    )
    assert min(values(recall_df, "kept")) >= 0.9
    assert fraction_matching(result_df.where("quality = 0"), "NOT kept") > 0.95


def test_predicts_language_of_held_out_documents(spark, sample_dir, texts):
    predictions_df = queries.predicted_languages(spark, sample_dir).where("held_out")
    assert values(predictions_df, "doc_id") == [
        doc_id for doc_id in texts if brute_force.is_held_out(doc_id, 5)
    ]
    assert (
        fraction_matching(
            predictions_df.join(tables.read(spark, sample_dir, "documents"), "doc_id"),
            "lang = lang_pred",
        )
        > 0.98
    )


def test_predicts_toxicity_of_held_out_documents(spark, large_dir):
    scores_df = queries.toxicity_scores(spark, large_dir).where("held_out")
    labelled_df = storage.checkpoint(
        scores_df.join(tables.read(spark, large_dir, "labels"), "doc_id")
    )
    assert fraction_matching(labelled_df.where("toxic = 1"), "predicted = 1") > 0.9
    assert fraction_matching(labelled_df.where("toxic = 0"), "predicted = 0") > 0.99


def test_flags_documents_over_token_limit(spark, sample_dir, texts):
    token_counts = queries.cached_token_counts(spark, sample_dir).collect()
    assert sorted(row[:2] for row in token_counts) == [
        (doc_id, len(text.encode())) for doc_id, text in texts.items()
    ]
    assert {(row.over_limit, row.n_tokens > 2048) for row in token_counts} == {
        (True, True),
        (False, False),
    }


def test_source_mix_is_within_tolerance_of_targets(spark, sample_dir):
    mix_df = queries.source_mix(spark, sample_dir).join(
        tables.read(spark, sample_dir, "documents"), "doc_id"
    )
    source_stats = mix_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.max("size"), F.max("copies")
    )
    source_stats = sorted(source_stats.collect())
    weights = {row.source: (3, 1, 2)[rank % 3] for rank, row in enumerate(source_stats)}
    targets = brute_force.mix_targets(
        {row.source: row.source_size for row in source_stats}, weights, 1.5, 2
    )
    for source, _, target, sampled_size, max_doc_size, max_copies in source_stats:
        assert (
            target == pytest.approx(targets[source])
            and abs(sampled_size - target) <= (max_doc_size + 1) / 2
            and max_copies <= 2
        )


def test_benchmark_contamination_matches_brute_force(spark, sample_dir, texts):
    benchmark_items = values(tables.read(spark, sample_dir, "benchmark"), "text")
    expected = [
        (doc_id, sum(brute_force.has_overlap(text, item) for item in benchmark_items))
        for doc_id, text in texts.items()
    ]
    assert any(count for _, count in expected)
    assert (
        values(queries.benchmark_contamination(spark, sample_dir), "doc_id", "n_items")
        == expected
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir, texts
):
    scored_rows = queries.language_model_scores(spark, sample_dir).collect()
    train_mask = [not brute_force.is_held_out(doc_id, 10) for doc_id in texts]
    baselines = brute_force.unigram_scores(list(texts.values()), train_mask)
    expected = [
        (doc_id, not is_train, *baseline)
        for doc_id, is_train, baseline in zip(texts, train_mask, baselines)
    ]
    assert_same_rows([row[:-1] for row in scored_rows], expected)
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert sum(row.score > row.base_score for row in held_out_rows) > 0.9 * len(
        held_out_rows
    )
