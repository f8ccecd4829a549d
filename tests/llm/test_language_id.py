import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablecraft.llm import jobs, language_id
from tablecraft.llm.language_id import (
    START,
    ContextTree,
    LanguageModel,
    identify_language,
    filter_by_language,
    train,
)
from tests.llm.support import (
    documents,
    make_documents_df,
    run_sql,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import assert_rows, make_df, get_physical_plan

# Syllables of two synthetic test languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tä", " "], "bb": ["ak", "ol", "str", "en", " "]}


def random_sentence(language: str, seed: int, length: int = 40) -> str:
    return "".join(random.Random(seed).choices(SYLLABLES[language], k=length))


def build_model(training_text: bytes, order: int) -> LanguageModel:
    padded = START * order + training_text
    counts = Counter(
        int.from_bytes(padded[i : i + order + 1]) for i in range(len(training_text))
    )
    return LanguageModel(
        ["x"],
        [ContextTree(np.array(list(counts)), np.array(list(counts.values())), order)],
        order,
    )


def reference_code_length(training_text: bytes, text: bytes, order: int) -> float:
    padded_training = START * order + training_text
    padded_text = START * order + text
    bits = 0.0
    for i in range(order, len(padded_text)):
        excluded = set()
        for length in range(order, -1, -1):
            context = padded_text[i - length : i]
            next_bytes = (
                padded_training[j]
                for j in range(order, len(padded_training))
                if padded_training[j - length : j] == context
            )
            counts = Counter(byte for byte in next_bytes if byte not in excluded)
            if counts:
                bits -= math.log2(
                    (counts[padded_text[i]] or len(counts))
                    / (counts.total() + len(counts))
                )
            if padded_text[i] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (random_sentence(language, seed), language)
        for language in SYLLABLES
        for seed in range(60)
    ]
    return make_df(
        spark,
        [*rows, (None, "cc"), ("", "cc"), ("unlabelled", None)],
        "text string, lang string",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train(labelled)


@settings(deadline=None, database=None)
@given(
    st.text("abcé", min_size=1).map(str.encode),
    st.lists(st.text("abcdé").map(str.encode)),
    st.integers(0, 6),
)
def test_code_lengths_match_reference_implementation(training_text, texts, order):
    expected = [reference_code_length(training_text, text, order) for text in texts]
    assert build_model(training_text, order).code_lengths(texts)[
        :, 0
    ].tolist() == pytest.approx(expected)


@pytest.mark.parametrize("context", [b"ab", b"zb", b"zz", b"ra"])
def test_next_byte_probabilities_sum_to_one(context):
    bits = (
        build_model(b"abracadabra", 2)
        .trees[0]
        .bits((int.from_bytes(context) << 8) + np.arange(256))
    )
    assert np.exp2(-bits).sum() == pytest.approx(1)


def test_text_spanning_multiple_slices_is_fully_scored(monkeypatch):
    monkeypatch.setattr(language_id, "SLICE_BYTES", 4)
    texts = [b"cadabra " * 9, b"", b"ab"]
    expected = [reference_code_length(b"abracadabra", text, 3) for text in texts]
    assert build_model(b"abracadabra", 3).code_lengths(texts)[
        :, 0
    ].tolist() == pytest.approx(expected)


def test_classifies_unseen_mixed_and_non_alphabetic_texts(spark, model):
    mixed_text = random_sentence("aa", 1, 300_000) + random_sentence("bb", 1, 900_000)
    texts = [
        random_sentence("aa", 100),
        random_sentence("bb", 100),
        mixed_text,
        None,
        "",
        "12 + 3 😀",
    ]
    predictions_df = (
        documents(spark, texts)
        .select("doc_id", identify_language("text", model).alias("guess"))
        .select("doc_id", "guess.*")
    )
    assert model.languages == ["aa", "bb"]
    expected = [
        (0, "aa", 1.0),
        (1, "bb", 1.0),
        (2, "bb", 1.0),
        (3, "und", 0.0),
        (4, "und", 0.0),
        (5, "und", 0.0),
    ]
    assert_rows(predictions_df.drop("bits_per_byte"), expected)


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    ambiguous_df = make_df(
        spark, [("same", "zz"), ("same", "yy")] * 20, "text string, lang string"
    )
    model = train(ambiguous_df, rows_per_language=1)
    assert {
        tuple(row[0][:2])
        for row in ambiguous_df.select(identify_language("text", model)).collect()
    } == {("yy", 0.5)}
    assert filter_by_language(ambiguous_df, model).isEmpty()


def test_training_keeps_all_contexts_or_raises_above_max_grams(spark):
    training_text = random_sentence("aa", 1, 400)
    unseen_texts = [
        random_sentence("aa", 2).encode(),
        random_sentence("bb", 2).encode(),
    ]
    docs = make_df(spark, [(training_text, "x")], "text string, lang string")
    assert train(docs).code_lengths(unseen_texts) == pytest.approx(
        build_model(training_text.encode(), 3).code_lengths(unseen_texts)
    )
    with pytest.raises(ValueError, match="over 40 grams"):
        train(docs, max_grams=40)


def test_job_returns_no_rows_for_empty_input(spark, tmp_path):
    make_df(spark, [], "doc_id bigint, text string, lang string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert jobs.document_languages(spark, str(tmp_path)).collect() == []


def test_model_trained_on_small_sample_distinguishes_languages(spark, labelled):
    small_model = train(labelled.repartition(5), rows_per_language=10)
    docs = documents(spark, [random_sentence("aa", 100), random_sentence("bb", 100)])
    assert_rows(
        docs.select("doc_id", identify_language("text", small_model).lang),
        [(0, "aa"), (1, "bb")],
    )


def test_duplicate_texts_do_not_shrink_training_sample(spark, labelled):
    duplicates_df = make_df(
        spark, [(random_sentence("aa", 0), "aa")] * 5000, "text string, lang string"
    )
    baseline_model, model_with_duplicates = (
        train(docs, rows_per_language=30)
        for docs in (labelled, labelled.union(duplicates_df))
    )
    unseen_texts = [random_sentence("aa", 100).encode()]
    assert (
        model_with_duplicates.code_lengths(unseen_texts).tolist()
        == baseline_model.code_lengths(unseen_texts).tolist()
    )


def test_filter_keeps_high_confidence_rows_unchanged(spark, model):
    confident_rows = [
        (1, random_sentence("aa", 100)),
        (1, random_sentence("aa", 100)),
        (None, random_sentence("bb", 100)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [*confident_rows, (2, None), (3, "404"), (4, "совсем другой язык")]
        )
    )
    filtered_df = filter_by_language(docs, model)
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_rows(check_and_drop_conflicting_columns(filtered_df), confident_rows)
    assert_rows(
        filter_by_language(docs, model, languages=["bb"]).select("doc_id", "text"),
        confident_rows[2:],
    )


def test_rejects_unknown_language_in_known_script(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    model = train(docs.filter("doc_id % 4 != 0"))
    held_out_df = docs.filter("doc_id % 4 = 0")
    # A synthetic Polish sentence.
    polish_df = documents(
        spark,
        [
            "Wczoraj wieczorem poszliśmy z przyjaciółmi do kina, a potem jedliśmy kolację."
        ],
    )
    assert filter_by_language(polish_df, model, max_bits_per_byte=16).count() == 1
    assert filter_by_language(polish_df, model).isEmpty()
    assert (
        filter_by_language(held_out_df, model, min_score=0).count()
        == held_out_df.count()
    )


def test_empty_model_predicts_undetermined_and_drops_only_non_alphabetic_texts(
    spark, labelled
):
    empty_model = train(labelled.limit(0))
    docs = documents(spark, ["word", "1", None])
    assert {
        row[0]
        for row in docs.select(identify_language("text", empty_model).lang).collect()
    } == {"und"}
    assert_rows(filter_by_language(docs, empty_model), [(0, "word")])


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = dict(run_sql(sample_dir, "SELECT doc_id, lang FROM documents")[1])
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    mislabelled_df = docs.selectExpr(
        "doc_id", "text", "IF(crc32(string(doc_id)) % 4 = 2, 'wrong', lang) AS lang"
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))

    rows = jobs.document_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )
    assert all(0 <= row.score <= 1 and row.lang_pred != "wrong" for row in rows)
