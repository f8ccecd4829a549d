from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tablecraft.llm.scratch import Scratch
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    random_words,
    text,
    check_and_drop_conflicting_columns,
)
from tests.support import make_arrow_table, assert_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_corpus(data_dir, rows, benchmark_texts) -> str:
    schema = ", ".join([SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)])
    full_rows = [
        (
            doc_id,
            doc_text,
            lang,
            None,
            doc_text and len(doc_text) or 0,
            *CONFLICTING_COLUMNS,
        )
        for doc_id, doc_text, lang in rows
    ]
    pq.write_table(make_arrow_table(full_rows, schema), data_dir / "documents.parquet")
    pq.write_table(
        make_arrow_table(enumerate(benchmark_texts), "item_id bigint, text string"),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, library
):
    shared_words = random_words(1, 60)
    benchmark_words = random_words(2, 15)
    words_by_doc = {doc_id: random_words(10 + doc_id, 100) for doc_id in range(7)}
    clean_text = f" {text(words_by_doc[0])}\n\n{text(random_words(3, 50_000))} "
    rows = [
        (0, clean_text, "xx"),
        (0, clean_text, "xx"),
        (1, text(words_by_doc[1]), None),
        (2, text(words_by_doc[1], ["and", "more"]), "xx"),
        (3, text(words_by_doc[3], shared_words), "xx"),
        (4, text(shared_words, words_by_doc[4]), "xx"),
        (5, text(words_by_doc[5][:50], benchmark_words, words_by_doc[5][50:]), "xx"),
        (None, text(words_by_doc[6]), "xx"),
        (7, text(benchmark_words, ["w1"]), "xx"),
        (8, "12 34", "xx"),
        (9, None, "xx"),
        (10, "", None),
    ]
    expected = {
        0: clean_text,
        1: text(words_by_doc[1]),
        3: text(words_by_doc[3]),
        4: text(words_by_doc[4]),
        5: f"{text(words_by_doc[5][:50])}\n{text(words_by_doc[5][50:])}",
        None: text(words_by_doc[6]),
    }
    encoded = check_and_drop_conflicting_columns(
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, rows, [text(benchmark_words)])
        )
    )
    assert encoded.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "text_sha256",
        "ids",
        "n_tokens",
        "is_lossless",
    ]
    assert encoded.filter("NOT is_lossless").isEmpty()
    actual = [
        (row.doc_id, library.decode(row.ids), row.n_chars, row.n_tokens)
        for row in encoded.collect()
    ]
    assert_rows(
        actual,
        [
            (doc_id, doc_text, len(doc_text), len(library.encode(doc_text)))
            for doc_id, doc_text in expected.items()
        ],
    )


def test_empty_input_returns_no_rows_and_preserves_schema(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [], [])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filtered_dfs, encoded = (
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert (
        all(df.dtypes == docs.dtypes and df.isEmpty() for df in filtered_dfs)
        and encoded.isEmpty()
    )


def test_encode_pieces_preserves_existing_decoded_column(spark):
    docs = documents(spark, ["some words"]).selectExpr(
        "*", "7 AS Decoded", "'old' AS n_tokens"
    )
    row = corpus_pipeline.encode_pieces(spark, docs, "").first()
    assert (row.Decoded, row.n_tokens, row.is_lossless) == (7, len(row.ids), True)


@pytest.fixture
def three_stages(spark, monkeypatch):
    """Install stub stages that increment doc_id and write a scratch table; return each stage's input and scratch paths."""
    stage_paths = []

    def increment_doc_ids(_, docs, sf_dir):
        scratch_df = Scratch.lasting(spark).store(
            docs.selectExpr("doc_id + 1 AS doc_id")
        )
        stage_paths.append(
            [Path(urlparse(df.inputFiles()[0]).path) for df in (docs, scratch_df)]
        )
        return scratch_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, increment_doc_ids) for name in "abc"]
    )
    return stage_paths


def test_run_deletes_intermediate_files_and_keeps_input_and_output(
    spark, tmp_path, three_stages
):
    assert_rows(
        corpus_pipeline.run(spark, write_corpus(tmp_path, [(0, "x", "xx")], [])), [(3,)]
    )
    assert [path.exists() for paths in three_stages for path in paths] == [True] + [
        False
    ] * 5


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, three_stages, monkeypatch
):
    data_dir = write_corpus(tmp_path, [(0, "x", "xx")], [])
    progress_dir = str(tmp_path / "progress")

    def fail(*_):
        raise OSError("the application was killed")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(
            corpus_pipeline, "STAGES", [*corpus_pipeline.STAGES[:2], ("c", fail)]
        )
        corpus_pipeline.run(spark, data_dir, progress_dir)
    assert_rows(corpus_pipeline.run(spark, data_dir, progress_dir), [(3,)])
    assert len(three_stages) == 3
