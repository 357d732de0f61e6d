"""Test that each pipeline stage removes exactly the bad documents injected for it."""

import pytest
from pyspark import TaskContext

import corpus_pipeline
from tests.comparing import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    prose,
    replace_words,
    rows,
    with_conflicting_columns,
)
from tillstar import storage

BENCHMARK_ITEM = prose(9000, 25)
# None of the letters in this synthetic language appear in the trained dictionaries.
FOREIGN_TEXT = prose(9001).translate(str.maketrans("aikmnostu", "аикмносту"))

CLEAN_DOCS = [
    (seed, prose(seed, 200, lang), lang, f"src{seed % 3}")
    for seed, lang in enumerate(["ka", "vr"] * 150)
]
CLEAN_DOCS += [(300, prose(300, 30_000), None, None), (None, prose(301), "ka", "src0")]
LOW_QUALITY_DOCS = [
    (1000 + seed, prose(1000 + seed).replace(" ", " | "), "ka") for seed in range(20)
]
BAD_DOCS_BY_STAGE = {
    "quality_rules": [
        *LOW_QUALITY_DOCS,
        *enumerate(EDGE_CASE_TEXTS, 1100),
        (1200, "again and " * 99),
    ],
    "language_id": [
        (2000, FOREIGN_TEXT),
        (2001, " ".join(map(str, range(100_000, 100_099)))),
    ],
    "near_dedup": [
        CLEAN_DOCS[0],
        (3000, CLEAN_DOCS[1][1], "vr"),
        (3001, replace_words(CLEAN_DOCS[2][1], [50, 150]), "ka"),
    ],
    "decontamination": [
        (
            4000,
            f"{prose(4000)} {replace_words(BENCHMARK_ITEM, [6, 12, 18])} {prose(4001)}",
            "ka",
        )
    ],
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("corpus")
    records_by_table = {
        "documents": CLEAN_DOCS
        + [row for bad_docs in BAD_DOCS_BY_STAGE.values() for row in bad_docs],
        "labels": [(row[0], 1) for row in CLEAN_DOCS]
        + [(row[0], 0) for row in LOW_QUALITY_DOCS[:10]],
        "benchmark": [(1, BENCHMARK_ITEM)],
    }
    for table, records in records_by_table.items():
        rows(spark, table, records).write.parquet(f"{directory}/{table}.parquet")
    return str(directory)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_removes_only_bad_documents_despite_task_retries(
    spark, corpus_dir, name, stage
):
    def fail_first_attempt(batches):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on the way")
        yield from batches

    docs = with_conflicting_columns(
        rows(spark, "documents", CLEAN_DOCS + BAD_DOCS_BY_STAGE[name]),
        "kept rejected quality size",
    ).coalesce(2)
    filtered_df = storage.materialize(
        stage(spark, docs.mapInArrow(fail_first_attempt, docs.schema), corpus_dir)
    )
    assert filtered_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
    assert values(filtered_df, *filtered_df.columns) == values(
        rows(spark, "documents", CLEAN_DOCS), *filtered_df.columns
    )


def test_full_pipeline_mixes_only_clean_documents(spark, corpus_dir):
    mixed_rows = corpus_pipeline.run_pipeline(spark, corpus_dir).collect()
    assert {row.doc_id for row in mixed_rows} <= {row[0] for row in CLEAN_DOCS}
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows) and {
        row.epoch for row in mixed_rows
    } == {0, 1}
    assert sum(row.size for row in mixed_rows) == pytest.approx(
        1.5 * 90_080, abs=15_300
    )


def test_empty_input_returns_empty_mix(spark, tmp_path):
    for table in SCHEMAS:
        rows(spark, table, []).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
