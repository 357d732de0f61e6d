"""Tests that cached token counts match the tokenizer library and that each distinct text is encoded only once."""

import os

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, get_physical_plan, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    rows,
    with_conflicting_columns,
)
from tillstar.errors import InvalidRequestError
from tillstar.llm.token_counts import TokenCountCache, TokenizerFile, count_tokens

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"
BY_PIECE = "piece_bpe_32k.model"


def tokenizer_path(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(f"set TOKENIZER_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_reference_counter(name):
    if name == BY_PIECE:
        processor = sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        )
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", [BY_WORD, BY_BYTE, BY_PIECE])
def test_counts_match_reference_on_edge_case_duplicate_and_long_texts(
    spark, tmp_path, name
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b <|ENDOFTEXT|> <s>",
        prose(1, 50_000),
        "x" * 20_000,
    ]
    records = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    df = with_conflicting_columns(
        rows(spark, "documents", records), "content content_digest n_tokens n_bytes"
    )
    counts_df = count_tokens(
        df,
        TokenizerFile.load(tokenizer_path(name), by_word=name == BY_WORD),
        str(tmp_path),
    )
    reference_counter = make_reference_counter(name)
    expected = [
        (doc_id, len((text or "").encode()), reference_counter(text or ""))
        for doc_id, text in records
    ]
    assert_same_rows(counts_df.collect(), expected)


def test_per_word_counts_match_full_text_counts():
    per_word_counter = TokenizerFile.load(
        tokenizer_path(BY_WORD), by_word=True
    ).counter()
    reference_counter = make_reference_counter(BY_WORD)
    fragments = st.sampled_from(
        [*" \t\n\x0b\x1f\x85\u00a0\u2000\u0301ΣİA'", "'s", "<|endoftext|>"]
    ) | st.text(max_size=4)

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.lists(st.lists(fragments).map("".join), min_size=1, max_size=4))
    def assert_counts_match(texts):
        assert per_word_counter(pa.array(texts)) == list(map(reference_counter, texts))

    assert_counts_match()


@pytest.mark.parametrize("name", [BY_BYTE, BY_PIECE, "byte_bpe_50k.tiktoken"])
def test_by_word_rejects_unsupported_tokenizers(name):
    with pytest.raises(InvalidRequestError):
        TokenizerFile.load(tokenizer_path(name), by_word=True)


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, monkeypatch
):
    appended_counts = []
    plans = []
    original_append = TokenCountCache.append

    def record_and_append(cache, counts_df):
        appended_counts.append(values(counts_df, "n_tokens"))
        plans.append(get_physical_plan(counts_df))
        original_append(cache, counts_df)

    monkeypatch.setattr(TokenCountCache, "append", record_and_append)
    tokenizer = TokenizerFile.load(tokenizer_path(BY_WORD), by_word=True)
    first_batch = ["a b", " a\n\nb ", "a b", "c"]
    second_batch = ["a\tb", "d e f", "d e f"]
    for texts, expected in [
        ([], []),
        (first_batch, [1, 2, 2, 2]),
        (second_batch, [2, 3, 3]),
        (second_batch, [2, 3, 3]),
    ]:
        assert (
            values(
                count_tokens(make_documents(spark, texts), tokenizer, str(tmp_path)),
                "n_tokens",
            )
            == expected
        )
    assert appended_counts == [[1, 2], [3]]
    assert all(
        "LeftSemi" in plan and "Exchange hashpartitioning" not in plan for plan in plans
    )

    count_tokens(
        make_documents(spark, ["c"]),
        TokenizerFile.load(tokenizer_path(BY_BYTE)),
        str(tmp_path),
    )
    assert appended_counts[2:] == [[1]]


def test_rows_with_duplicate_ids_append_each_cache_miss_once(spark, tmp_path):
    tokenizer = TokenizerFile.load(tokenizer_path(BY_WORD), by_word=True)
    count_tokens(make_documents(spark, ["a"]), tokenizer, str(tmp_path))
    token_counts = [
        (1, 1),
        (1, 2),
        (1, 2),
        (1, 3),
        (0, 3),
        (2, 2),
        (None, 4),
        (None, 5),
        (3, 5),
        (4, 6),
    ]
    df = rows(
        spark,
        "documents",
        [(doc_id, "a " * n_tokens) for doc_id, n_tokens in token_counts],
    )
    assert_same_rows(
        count_tokens(df, tokenizer, str(tmp_path)).drop("n_bytes").collect(),
        token_counts,
    )
    assert values(
        TokenCountCache(spark, str(tmp_path), tokenizer).entries(), "n_tokens"
    ) == [1, 2, 3, 4, 5, 6]


def test_duplicate_cache_entries_and_hot_key_do_not_cause_join_fanout(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tokenizer = TokenizerFile.load(tokenizer_path(BY_WORD), by_word=True)
    df = make_documents(spark, ["a b"] * 5000 + ["c"])
    count_tokens(df, tokenizer, str(tmp_path))
    cache = TokenCountCache(spark, str(tmp_path), tokenizer)
    cache.append(cache.entries())
    assert (
        values(count_tokens(df, tokenizer, str(tmp_path)), "n_tokens")
        == [1] + [2] * 5000
    )
