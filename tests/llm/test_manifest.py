import hashlib
import re
from functools import reduce
from itertools import batched

import pytest
from pyspark.sql.functions import col

from tablecraft.llm import jobs, manifest
from tablecraft.llm.manifest import DOCUMENT_FIELDS, Manifest, concat_siblings
from tablecraft.operators.joins import Lookup
from tests.llm.support import with_conflicting_columns
from tests.support import (
    assert_rows,
    assert_scalable,
    executed_plans,
    make_df,
    sum_shuffle_metric,
)

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's Merkle proof: its left and right siblings at every level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = list(batched(nodes, fanout))
        for leaf_idx, proof in enumerate(proofs):
            group_idx, offset = divmod(leaf_idx // leaves_per_node, fanout)
            proof.append(
                (
                    "".join(groups[group_idx][:offset]),
                    "".join(groups[group_idx][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(*group) for group in groups
        ], leaves_per_node * fanout
    return nodes[0], proofs


def expected_entries(rows: list[tuple], fanout: int = 2) -> list[tuple]:
    languages = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    leaf_groups = [
        sorted(
            (row[0] is not None, row[0], leaf_of(row)) for row in rows if row[2] == lang
        )
        for lang in languages
    ]
    subtrees = [
        build_merkle_tree([leaf for _, _, leaf in leaves], fanout)
        for leaves in leaf_groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (key, lang, position, leaf, subroot, root, proof + subroot_proof)
        for lang, leaves, (subroot, proofs), subroot_proof in zip(
            languages, leaf_groups, subtrees, subroot_proofs
        )
        for position, ((_, key, leaf), proof) in enumerate(zip(leaves, proofs), start=1)
    ]


def expected_verdicts(rows: list[tuple], rows_to_verify: list[tuple]) -> list[tuple]:
    entries, results = expected_entries(rows), []
    for row in rows_to_verify:
        leaf = leaf_of(row)
        matches = [entry for entry in entries if entry[3] == leaf] or [
            entry for entry in entries if entry[0] == row[0]
        ]
        if matches:
            *_, root, proof = matches[0]
            computed_root = reduce(
                lambda node, siblings: digest(siblings[0], node, siblings[1]),
                proof,
                leaf,
            )
            results.append((*matches[0], computed_root, computed_root == root))
        else:
            results.append((row[0], *[None] * 7, False))
    return results


def make_documents_df(spark, num_rows: int):
    return make_df(
        spark, [(key, "web", "en", 1, "x") for key in range(num_rows)], SCHEMA
    )


def make_edge_case_rows() -> list[tuple]:
    rows_per_lang = {
        "en": 70,
        "de": 16,
        "fr": 17,
        None: 3,
        "": 2,
        "é": 1,
        "Z": 4,
        "￮": 1,
        "😀": 1,
    }
    rows = [
        (100 - 7 * i, "web", lang, i, f"tëxt {i}")
        for lang, num_rows in rows_per_lang.items()
        for i in range(num_rows)
    ]
    return [
        *rows,
        *rows[:2],
        (None,) * 5,
        (None, "-", "en", -1, ""),
        (100, None, "en", None, "long " * 400_000),
    ]


@pytest.mark.parametrize("fanout", [2, 3])
def test_entries_match_in_memory_merkle_tree(spark, monkeypatch, any_size, fanout):
    monkeypatch.setattr(manifest, "BLOCK_NODES", 4)
    docs = with_conflicting_columns(
        make_df(spark, make_edge_case_rows(), SCHEMA)
    ).selectExpr("*", "1 AS leaf", "2 AS tree")
    with executed_plans(spark) as plans:
        assert_rows(
            Manifest.of(docs.repartition(3), fanout=fanout).entries,
            expected_entries(make_edge_case_rows(), fanout),
        )
    assert_scalable("".join(plans))


def test_all_levels_of_a_block_share_one_sort(spark):
    with executed_plans(spark) as plans:
        Manifest.of(make_documents_df(spark, manifest.BLOCK_NODES))
    post_shuffle_plans = [
        plan.partition("Exchange")[0] for plan in plans if "step_0" in plan
    ]
    assert [
        re.findall(r"(Window|Sort) \(\d+\)", plan) for plan in post_shuffle_plans
    ] == [["Window"] * 10 + ["Sort"]]


def test_only_unchanged_rows_pass_verification(spark):
    changed = [
        (93, "web", "en", 1, "text 1"),
        (86, "we", "ben", 2, "tëxt 2"),
        (None, None, None, None, ""),
    ]
    unknown = [(12345, "web", "en", 1, "new")]
    docs = make_df(spark, make_edge_case_rows() + changed + unknown, SCHEMA)
    results = (
        Manifest.of(make_df(spark, make_edge_case_rows(), SCHEMA))
        .verify(docs)
        .collect()
    )
    assert sorted(row.leaf for row in results if row.verified) == sorted(
        map(leaf_of, make_edge_case_rows())
    )
    failed = [
        (row.key, row.folded_root is not None) for row in results if not row.verified
    ]
    assert_rows(failed, [(93, True), (86, True), (None, True), (12345, False)])


@pytest.mark.parametrize("is_stored", [False, True], ids=["built", "stored"])
def test_verify_handles_duplicate_null_and_unknown_keys(
    spark, monkeypatch, tmp_path, any_size, is_stored
):
    monkeypatch.setattr(manifest, "BLOCK_NODES", 4)
    rows = make_edge_case_rows()[:-1]
    skewed_rows = [
        *[rows[20]] * 100,
        *((None, "web", "en", i, "") for i in range(100)),
        *[(777, *[None] * 4)] * 3,
    ]
    rows_to_verify = [
        *rows[5:],
        (93, "web", "fr", 1, "edited"),
        (-320, "web", "de", 60, "tëxt 60"),
        *skewed_rows,
    ]
    doc_manifest = Manifest.of(make_df(spark, rows, SCHEMA))
    if is_stored:
        doc_manifest.entries.write.parquet(f"{tmp_path}/entries")
        doc_manifest = Manifest(spark.read.parquet(f"{tmp_path}/entries"))
    assert_rows(
        doc_manifest.verify(make_df(spark, rows_to_verify, SCHEMA)),
        expected_verdicts(rows, rows_to_verify),
    )


def test_verify_shuffle_bytes_per_row_do_not_grow_with_tree_height(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(manifest, "BLOCK_NODES", 32)

    def measure_bytes_per_row(num_rows: int) -> float:
        docs = make_documents_df(spark, num_rows)
        return (
            sum_shuffle_metric(
                Manifest.of(docs).verify(docs).select("verified"), "dataSize"
            )
            / num_rows
        )

    assert measure_bytes_per_row(16_384) < 1.05 * measure_bytes_per_row(1024)


def test_leaves_are_looked_up_only_for_duplicate_keys(spark, monkeypatch):
    rows = [
        (key, "web", "en", i, "x") for i, key in enumerate([*range(100), 7, None, None])
    ]
    docs = make_df(spark, rows, SCHEMA)
    original_lookup_of = Lookup.of
    lookup_sizes = []
    doc_manifest = Manifest.of(docs)

    def build_lookup_and_record_size(*args, **kwargs):
        lookup = original_lookup_of(*args, **kwargs)
        lookup_sizes.append(lookup.table.count())
        return lookup

    monkeypatch.setattr(Lookup, "of", build_lookup_and_record_size)
    assert_rows(doc_manifest.verify(docs), expected_verdicts(rows, rows))
    assert sum(lookup_sizes) < 1.1 * len(rows)


def test_changes_reports_added_removed_edited_moved_and_duplicated_keys(
    spark, any_size
):
    unchanged = [(key, "web", "de", 1, "x") for key in (1, 2, 3)]
    english = {key: (key, "web", "en", 1, "y") for key in (3, 4, 5, 6, 7, 8, None)}
    before = [*unchanged, *english.values()]
    after = [
        *unchanged,
        english[4],
        english[5],
        english[5],
        (6, "web", None, 1, "y"),
        (7, "web", "en", 1, "z"),
    ]
    manifests = [
        Manifest.of(make_df(spark, rows, SCHEMA))
        for rows in (before, [*after, (9, *[None] * 4)])
    ]
    changed = [
        (3, "changed", 2, 1),
        (5, "changed", 1, 2),
        (6, "changed", 1, 1),
        (7, "changed", 1, 1),
    ]
    added_or_removed = [
        (8, "removed", 1, 0),
        (None, "removed", 1, 0),
        (9, "added", 0, 1),
    ]
    with executed_plans(spark) as plans:
        assert_rows(manifests[0].changes(manifests[1]), changed + added_or_removed)
    assert_scalable("".join(plans))


def test_single_row_root_equals_leaf_hash(spark):
    row = (1, "web", "en", 2, "hi")
    docs = make_df(spark, [row], SCHEMA)
    result = (
        Manifest.of(docs)
        .verify(docs)
        .select("subroot", "root", concat_siblings(col("proof")), "verified")
    )
    assert_rows(result, [(digest("1:13:web2:en1:22:hi"), leaf_of(row), "", True)])


def test_empty_input_returns_no_entries(spark):
    empty_df = make_df(spark, [], SCHEMA)
    empty_manifest = Manifest.of(empty_df)
    assert (
        empty_manifest.verify(empty_df).collect()
        == empty_manifest.changes(empty_manifest).collect()
        == []
    )


def test_stored_manifest_verifies_source_documents(spark, sample_dir, tmp_path):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select(*DOCUMENT_FIELDS)
        .collect()
    )
    assert_rows(
        jobs.document_manifest(spark, sample_dir, str(tmp_path)), expected_entries(rows)
    )
    result = jobs.verify_documents(spark, sample_dir, str(tmp_path))
    assert_rows(result.groupBy("verified").count(), [(True, len(rows))])
    make_df(spark, map(tuple, rows[1:]), SCHEMA).write.parquet(
        f"{tmp_path}/copy/documents.parquet"
    )
    assert_rows(
        jobs.changed_documents(spark, f"{tmp_path}/copy", str(tmp_path)),
        [(rows[0].doc_id, "removed", 1, 0)],
    )
