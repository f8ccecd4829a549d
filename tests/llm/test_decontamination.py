import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablecraft.llm import decontamination, jobs, sql
from tablecraft.llm.decontamination import (
    ITEM_BYTES_PER_PASS,
    decontaminate,
    with_overlap,
)
from tablecraft.llm.suffix_automaton import SuffixAutomaton, normalized_words
from tests.llm.support import (
    assert_leading_columns_match_sql,
    documents,
    make_documents_df,
    random_words,
    text,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import assert_rows, make_df, get_physical_plan

BENCHMARK_WORDS = random_words(1, 14)
BENCHMARK_ITEMS = [
    (10, text(BENCHMARK_WORDS)),
    (9, text(BENCHMARK_WORDS[4:])),
    (3, "Red fox"),
    (3, "red fox"),
    (None, "owl"),
    (5, None),
    (6, "?!"),
]


@pytest.fixture
def items(spark):
    return make_df(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.text("abc", max_size=9), max_size=5),
    st.lists(st.text("abcd"), min_size=1),
    st.integers(1, 4),
)
def test_automaton_finds_all_matching_windows_with_longest_suffix_match(
    items, texts, width
):
    """Each generated character represents one word."""
    expected, offset = set(), 0
    for doc in texts:
        for end in range(1, len(doc) + 1):
            longest_match = max(
                length
                for length in range(end + 1)
                if doc[end - length : end] in " ".join(items)
            )
            for item_index, item in enumerate(items):
                size = min(width, len(item))
                if 0 < size <= end and doc[end - size : end] in item:
                    expected.add(
                        (offset + end - size, offset + end, item_index, longest_match)
                    )
        offset += len(doc)

    automaton = SuffixAutomaton([" ".join(item).encode() for item in items], width)
    matches = automaton.matches(
        normalized_words([" ".join(doc).encode() for doc in texts])
    )
    actual = {
        (start, end, item, size)
        for start, end, window, size in matches
        for item in automaton.items_of(window)
    }
    assert actual == expected


@pytest.mark.parametrize(
    "per_pass", [ITEM_BYTES_PER_PASS, 20], ids=["one automaton", "several"]
)
def test_overlaps_match_hand_computed_values(spark, items, per_pass):
    texts = [
        None,
        text(BENCHMARK_WORDS[:9]),
        f"Before: {', '.join(BENCHMARK_WORDS[:10]).upper()}; after.",
        f"{text(BENCHMARK_WORDS)} and a red-fox owl",
        "red",
        "fox RÉD fox",
        text(random_words(2, 200_000), ["owl"]),
    ]
    expected = [
        (0, 0, 0, 0, [], [], None),
        (1, 9, 0, 0, [], [], None),
        (2, 12, 10, 10, [[1, 11]], ["10"], "Before:\nafter."),
        (3, 19, 17, 14, [[0, 14], [16, 19]], ["10", "3", "9"], "and a"),
        (4, 1, 0, 0, [], [], None),
        (5, 3, 0, 0, [], [], None),
        (6, 200_001, 1, 1, [[200_000, 200_001]], [], text(random_words(2, 200_000))),
    ]
    overlap_df = with_overlap(
        documents(spark, texts), items, item_bytes_per_pass=per_pass
    )
    assert_rows(overlap_df.select("doc_id", "overlap.*"), expected)


@pytest.mark.parametrize("only_spark_opens_the_store", [False, True])
def test_automata_are_built_on_executors(
    spark, items, monkeypatch, only_spark_opens_the_store
):
    driver_pid = os.getpid()
    original_init = SuffixAutomaton.__init__

    def init_on_executor_only(*args):
        if os.getpid() == driver_pid:
            raise AssertionError("built outside a task")
        original_init(*args)

    monkeypatch.setattr(SuffixAutomaton, "__init__", init_on_executor_only)
    if only_spark_opens_the_store:
        monkeypatch.setattr(decontamination, "_opens_without_spark", lambda _: False)
    else:
        for method_name in ("toLocalIterator", "toArrow"):
            monkeypatch.setattr(
                type(items),
                method_name,
                lambda *_: pytest.fail("fetched from the cluster"),
            )
    overlap_df = with_overlap(
        documents(spark, [f"{text(BENCHMARK_WORDS)} red fox owl", "clean"]),
        items,
        item_bytes_per_pass=60,
    )
    assert_rows(
        overlap_df.select("doc_id", "overlap.n_hit", "overlap.items"),
        [(0, 17, ["10", "3", "9"]), (1, 0, [])],
    )


def test_removes_contaminated_spans_and_drops_documents_above_max_coverage(
    spark, items
):
    rows = [
        (1, "one owl"),
        (1, "one owl"),
        (2, "a red fox"),
        (None, " clean  text "),
        (3, None),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    clean_df = decontaminate(docs, items)
    assert (
        clean_df.dtypes == docs.dtypes
        and get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    )
    assert_rows(
        check_and_drop_conflicting_columns(clean_df),
        [(1, "one"), (1, "one"), *rows[3:]],
    )
    assert_rows(
        decontaminate(docs, items, max_coverage=0).select("doc_id", "text"), rows[3:]
    )


def test_handles_empty_documents_or_benchmark(spark, items):
    assert decontaminate(documents(spark, []), items).collect() == []
    assert_rows(
        decontaminate(documents(spark, ["owl", None]), items.limit(0)),
        [(0, "owl"), (1, None)],
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert_leading_columns_match_sql(
        jobs.benchmark_overlap(spark, sample_dir), sample_dir, sql.BENCHMARK_OVERLAP
    )
