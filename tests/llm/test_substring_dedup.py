import re
from collections import Counter

import pytest

from tablecraft.llm import jobs, sketch, sql
from tablecraft.llm.substring_dedup import remove_repeats, with_repeats
from tests.llm.support import (
    assert_leading_columns_match_sql,
    documents,
    make_documents_df,
    random_words,
    text,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import assert_rows, collect_with_shuffle_loss, get_physical_plan


def brute_force_dedup(texts: list[str | None], window: int) -> list[tuple]:
    words_by_doc = [(doc_text or "").encode().split() for doc_text in texts]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    rows = []
    for doc_id, (words, ngrams) in enumerate(zip(words_by_doc, ngrams_by_doc)):
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        rows.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                [word for i, word in enumerate(words) if i not in removed_positions],
            )
        )
    return rows


def normalize_results(rows) -> list[tuple]:
    return sorted(
        (
            doc_id,
            n_words,
            n_removed,
            ((original_text or "") if deduped_text is None else deduped_text)
            .encode()
            .split(),
        )
        for doc_id, original_text, (n_words, n_removed, deduped_text) in rows
    )


@pytest.mark.parametrize(
    "counters_per_hash", [sketch.COUNTERS_PER_HASH, 0.01], ids=["roomy", "saturated"]
)
def test_result_is_exact_regardless_of_sketch_saturation(
    spark, many_blocks, monkeypatch, counters_per_hash
):
    monkeypatch.setattr(sketch, "COUNTERS_PER_HASH", counters_per_hash)
    texts = [
        None,
        "",
        " \n",
        *(text(random_words(seed, seed, vocabulary=6)) for seed in range(70)),
    ]
    result = with_repeats(documents(spark, texts), window=6)
    assert normalize_results(
        collect_with_shuffle_loss(result, after_rows=10)
    ) == brute_force_dedup(texts, 6)


def test_detects_duplicates_at_min_length_within_documents_and_in_long_texts(spark):
    below_threshold = random_words(1, 34)
    at_threshold = random_words(2, 35)
    intra_doc_passage = random_words(3, 40)
    texts = [
        text(below_threshold, ["x"], at_threshold),
        text(random_words(4, 200_000), at_threshold, ["y"], below_threshold).replace(
            " ", "\n\t", 5
        ),
        text(intra_doc_passage, ["z"], intra_doc_passage),
        text(at_threshold).upper(),
        "la " * 36,
        "lu " * 35,
    ]
    actual = normalize_results(with_repeats(documents(spark, texts)).collect())
    assert [row[2] for row in actual] == [35, 35, 80, 0, 36, 0]
    assert actual == brute_force_dedup(texts, 35)


def test_plan_avoids_text_shuffles_and_joins(spark):
    plan = get_physical_plan(with_repeats(documents(spark, ["a"])))
    assert plan.count("Bucketed: true") == 2 and not re.search("Join", plan)


def test_removes_duplicate_spans_drops_emptied_rows_and_preserves_others(spark):
    rows = [
        (1, "a  b c d\te"),
        (None, "x b c d"),
        (2, "p q r"),
        (2, "p q r"),
        (3, None),
        (4, " clean \n text "),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows).selectExpr("*", "-1L AS n_chars")
    )
    deduped_df = remove_repeats(docs, window=3)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows(
        check_and_drop_conflicting_columns(deduped_df),
        [(1, "a\ne", 3), (None, "x", 1), (3, None, -1), (*rows[-1], -1)],
    )


def test_preserves_extra_columns_of_any_type_and_invalid_utf8(spark):
    docs = spark.range(2).selectExpr(
        "concat(string(X'FF'), id, ' a b c') AS text",
        "map('k', array(struct(id))) AS nested",
        "TIMESTAMP '2020-01-02 03:04:05' AS zoned",
        "TIMESTAMP_NTZ '2020-01-02 03:04:05' AS local",
        "1.50 AS exact",
        "NULL AS nothing",
    )
    deduped_df = remove_repeats(docs, window=3)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows(deduped_df.drop("text"), docs.drop("text"))
    assert_rows(deduped_df.selectExpr("hex(text)"), [("FF30",), ("FF31",)])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    assert_leading_columns_match_sql(
        jobs.repeated_passages(spark, sample_dir), sample_dir, sql.REPEATED_PASSAGES
    )
