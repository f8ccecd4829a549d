from dataclasses import replace
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tablecraft.llm import jobs
from tablecraft.llm.tables import resolve_tokenizer_path
from tablecraft.llm.token_counts import CountCache, TokenCounter, count_tokens
from tests.llm.support import (
    documents,
    make_documents_df,
    random_words,
    run_sql,
    measure_shuffle_bytes,
    text,
    with_conflicting_columns,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.load(resolve_tokenizer_path())


def test_counts_match_sentencepiece_on_edge_cases(
    spark, counter, library, tmp_path, any_size
):
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (None, "a▁b"),
        (4, "<s>é\n "),
        (5, text(random_words(1, 50_000))),
    ]
    counts = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows)), counter, str(tmp_path)
    )
    assert_rows(
        counts,
        [
            (
                doc_id,
                len((doc_text or "").encode()),
                len(library.encode(doc_text or "")),
            )
            for doc_id, doc_text in rows
        ],
    )
    assert CountCache.open(spark, str(tmp_path), counter).entries().count() == 4


def test_second_run_encodes_and_appends_only_uncached_texts(
    spark, counter, tmp_path, any_size
):
    count_tokens(documents(spark, ["one", "two words"]), counter, str(tmp_path))
    stub_counter = replace(counter, count=lambda texts: [-1 for _ in texts])
    counts = count_tokens(
        documents(spark, ["two words", "new", "new", "one"]),
        stub_counter,
        str(tmp_path),
    )
    assert_rows(counts.drop("n_bytes"), [(0, 2), (1, -1), (2, -1), (3, 1)])
    assert CountCache.open(spark, str(tmp_path), counter).entries().count() == 3


def test_warm_cache_shuffle_size_is_proportional_to_cache_misses(
    spark, counter, tmp_path, monkeypatch, any_size
):
    shuffle_bytes = []
    original_append = CountCache.append

    def measure_and_append(cache, entries):
        shuffle_bytes.append(measure_shuffle_bytes(entries))
        original_append(cache, entries)

    monkeypatch.setattr(CountCache, "append", measure_and_append)
    documents(
        spark, [text(random_words(seed, 150)) for seed in range(4000)]
    ).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    count_tokens(docs.filter("doc_id >= 40"), counter, str(tmp_path / "cache"))
    assert (
        count_tokens(docs, counter, str(tmp_path / "cache"))
        .filter("n_tokens > 150")
        .count()
        == 4000
    )
    cold_bytes, warm_bytes = shuffle_bytes
    assert 0.009 < warm_bytes / cold_bytes < 0.013


def test_saturated_filter_does_not_affect_counts(
    spark, counter, library, tmp_path, as_if_large
):
    texts = [text(random_words(seed, 1 + seed % 5)) for seed in range(1500)]
    count_tokens(documents(spark, texts[:500]), counter, str(tmp_path))
    counts = count_tokens(
        documents(spark, texts), counter, str(tmp_path), filter_blocks=2
    )
    assert_rows(counts.drop("n_bytes"), enumerate(map(len, library.encode(texts))))
    assert CountCache.open(spark, str(tmp_path), counter).entries().count() == len(
        set(texts)
    )


def test_duplicate_cache_entries_do_not_duplicate_rows(spark, counter, tmp_path):
    docs = documents(spark, ["one"])
    cache = CountCache.open(spark, str(tmp_path), counter)
    count_tokens(docs, counter, str(tmp_path))
    cache.append(cache.entries())
    assert_rows(count_tokens(docs, counter, str(tmp_path)), [(0, 3, 1)])


def test_shared_cache_directory_isolates_counts_by_tokenizer(
    spark, counter, library, tmp_path
):
    path = str(Path(resolve_tokenizer_path()).with_name("byte_bpe_50k.json"))
    texts = ["2024 1999", "a <|endoftext|> b"]
    expected = [
        len(Tokenizer.from_file(path).encode(doc_text, add_special_tokens=False))
        for doc_text in texts
    ]
    assert expected != list(map(len, library.encode(texts)))
    count_tokens(documents(spark, texts), counter, str(tmp_path))
    counts = count_tokens(
        documents(spark, texts), TokenCounter.load(path), str(tmp_path)
    )
    assert_rows(counts.drop("n_bytes"), enumerate(expected))


def test_empty_input_returns_no_rows(spark, counter, tmp_path):
    assert count_tokens(documents(spark, []), counter, str(tmp_path)).collect() == []


def test_job_flags_documents_over_token_limit(spark, sample_dir, library):
    _, rows = run_sql(sample_dir, "SELECT doc_id, coalesce(text, '') FROM documents")
    counts = [
        (doc_id, len(doc_text.encode()), len(library.encode(doc_text)))
        for doc_id, doc_text in rows
    ]
    assert_rows(
        jobs.token_counts(spark, sample_dir), [(*row, row[2] > 4096) for row in counts]
    )
