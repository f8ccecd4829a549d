import re
from fractions import Fraction

import pytest

from tablecraft.llm import jobs, sql
from tablecraft.llm.licenses import LicenseScan
from tablecraft.llm.scratch import Scratch
from tests.llm.support import (
    assert_leading_columns_match_sql,
    documents,
    make_documents_df,
    random_words,
    text,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan


@pytest.mark.parametrize("width, vocabulary", [(1, 25), (2, 5)])
def test_filtered_join_matches_brute_force_join(spark, width, vocabulary):
    def get_ngrams(words: list[str]) -> set[tuple]:
        return set(zip(*(words[start:] for start in range(width))))

    templates = {
        text(random_words(seed, 2 + seed, vocabulary)): f"label{seed}"
        for seed in range(14)
    }
    blocks = [
        [
            random_words(
                100 + 4 * doc_id + block_idx,
                (doc_id + block_idx) % 30,
                vocabulary * 6 // 5,
            )
            for block_idx in range(4)
        ]
        for doc_id in range(90)
    ]
    docs = documents(
        spark, [".\n".join(map(text, doc_blocks)) for doc_blocks in blocks]
    )
    scan = LicenseScan.of(docs, templates=templates, token_words=width)
    pairs = [
        (
            doc_id,
            block_idx,
            template,
            label,
            Fraction(
                len(
                    get_ngrams(block)
                    & (template_ngrams := get_ngrams(template.split()))
                ),
                len(template_ngrams),
            ),
        )
        for doc_id, doc_blocks in enumerate(blocks)
        for block_idx, block in enumerate(doc_blocks)
        for template, label in templates.items()
    ]
    for threshold in ("0.3", "0.7", "1"):
        expected = [
            (*pair, float(containment))
            for *pair, containment in pairs
            if containment >= Fraction(threshold)
        ]
        assert 0 < len(expected) < len(pairs)
        assert_rows(scan.matches(float(threshold)), expected)


def test_tokens_are_ranked_by_block_frequency(spark):
    scan = LicenseScan.of(
        documents(spark, ["a b b b.\na", "a b c"]),
        templates={"a b c d": "x"},
        token_words=1,
    )
    assert list(scan.ranks) == ["d", "c", "b", "a"]


def test_report_matches_hand_computed_values(spark):
    reworded = """Permission is granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction"""
    rows = [
        (1, None),
        (2, "CC-BY-NC, cc by\n\nnc; Under the MIT License"),
        (3, "under the MİT license, under the mit licenses, apache license version 20"),
        (None, reworded),
        (None, reworded),
        (4, "All rights.\nReserved"),
        (4, "Under version 3 of the GNU General Public License."),
        (5, text(random_words(1, 200_000), ["Apache License, Version 2.0"])),
    ]
    expected = [
        (1, 0, 0, None, None, "", "", 0.0),
        (2, 10, 3, 0, 6, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
        (3, 12, 0, None, None, "", "", 0.0),
        *[(None, 28, 0, None, None, "", "mit", 25 / 27)] * 2,
        (4, 3, 0, None, None, "", "", 0.0),
        (4, 9, 0, None, None, "", "gpl-3", 1.0),
        (5, 200_005, 1, 200_000, 200_000, "apache-2", "apache-2", 1.0),
    ]
    assert_rows(
        LicenseScan.of(
            with_conflicting_columns(make_documents_df(spark, rows))
        ).report(),
        expected,
    )


def test_distinguishes_related_licenses(spark):
    gnu_notice = """This library is free software; you can redistribute it and/or
        modify it under the terms of the GNU {0} Public License as published by the Free Software
        Foundation; either version {1} of the License, or (at your option) any later version.

        See the GNU {0} Public License for more details."""
    cross_references = """You have permission to link or combine any covered work with a work licensed
        under version 3 of the GNU Affero General Public License into a single combined work.
        If this is what you want to do, use the GNU Lesser General Public License instead of this License."""
    expected = {
        "We reserved seats for all the human rights speakers.": "",
        "Licensed under CC BY-NC-SA 4.0": "cc-by-nc,cc-by-nc-sa",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa",
        gnu_notice.format("Lesser General", "3"): "lgpl",
        gnu_notice.format("Lesser General", "2.1"): "lgpl",
        gnu_notice.format("Affero General", "3"): "agpl",
        gnu_notice.format("General", "2"): "gpl-2",
        f"GNU GENERAL PUBLIC LICENSE\nVersion 3\n\n{cross_references}\n\n{gnu_notice.format('General', '3')}": "gpl-3",
        """Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:""": "bsd",
        "Choose the GNU General Public License version 2 or CC BY-SA.": "cc-by-sa,gpl-2",
    }
    report = LicenseScan.of(documents(spark, expected)).report()
    assert_rows(report.select("doc_id", "labels"), enumerate(expected.values()))


def test_plan_tokenizes_once_and_has_no_python_udfs(spark, sample_dir, monkeypatch):
    plans, original_store = [], Scratch.store
    monkeypatch.setattr(
        Scratch,
        "store",
        lambda scratch, df: plans.append(get_physical_plan(df))
        or original_store(scratch, df),
    )
    plans.append(get_physical_plan(jobs.license_report(spark, sample_dir)))
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans))
    assert "".join(plans).count("regexp_extract_all") == 1


def test_empty_input_returns_no_rows(spark):
    assert LicenseScan.of(documents(spark, [])).report().collect() == []


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="a word in each"):
        LicenseScan.of(documents(spark, []), templates={"--": "x"})


def test_job_matches_reference_sql(spark, sample_dir):
    assert_leading_columns_match_sql(
        jobs.license_report(spark, sample_dir), sample_dir, sql.LICENSE_PHRASES
    )
