"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import random
import re
from functools import cache
from itertools import pairwise, product

import pytest

from tablecraft.llm import audit_trails, jobs
from tablecraft.llm.audit_trails import Transition, compose_steps, find_min_cost_paths
from tablecraft.llm.conversation_repair import (
    build_repair_report,
    repair_segments,
    explode_repaired_turns,
)
from tests.llm.support import with_conflicting_columns
from tests.support import (
    assert_rows,
    assert_scalable,
    get_current_version,
    make_df,
    get_physical_plan,
)

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NEXT_ROLE = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def sort_nulls_first(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def find_violations(rows: list[tuple]) -> list[str | None]:
    violations = []
    for i, (_, role, text) in enumerate(rows):
        stripped = (text or "").strip(" \t\n\v\f\r")
        if not stripped:
            violations.append("blank")
        elif (role, text) in [row[1:] for row in rows[:i]]:
            violations.append("duplicate")
        else:
            violations.append(None if stripped[-1] in ".!?" else "truncated")
    return violations


def brute_force_repair(rows: list[tuple]) -> tuple[int, str, tuple]:
    """Return the optimal repair's cost, audit string and lines by comparing full edit script suffixes."""
    violations = find_violations(rows)

    @cache
    def repair_suffix(pos: int, prev_initial: str, inserts: int) -> tuple:
        def apply_edit(
            op: str, cost: int, role: str | None = None, text: str = ""
        ) -> tuple:
            suffix = repair_suffix(
                pos + (op != "I"),
                role[0] if role else prev_initial,
                inserts + 1 if op == "I" else 0,
            )
            return (
                cost + suffix[0],
                op + suffix[1],
                (f"{role}:{text}",) * bool(role) + suffix[2],
            )

        candidates = (
            [apply_edit("I", 2, NEXT_ROLE[prev_initial])] if inserts < 3 else []
        )
        if pos == len(rows):
            return min(
                [
                    *candidates,
                    (0 if prev_initial in ("", "a") else float("inf"), "", ()),
                ]
            )
        (_, role, text), penalty = rows[pos], int(violations[pos] == "truncated")
        candidates.append(apply_edit("D", 3))
        if violations[pos] not in ("blank", "duplicate"):
            candidates.append(
                apply_edit("R", 2 + penalty, NEXT_ROLE[prev_initial], text)
            )
            if role and (
                role[0] == NEXT_ROLE[prev_initial][0] or prev_initial + role[0] == "s"
            ):
                candidates.append(apply_edit("K", penalty, role, text))
        return min(candidates)

    return repair_suffix(0, "", 0)


def expected_report(rows: list[tuple], expected_ids: set = frozenset()) -> list[tuple]:
    report = []
    for conv_id in expected_ids | {row[0] for row in rows}:
        conv_rows = sort_nulls_first([row[1:] for row in rows if row[0] == conv_id])
        turns = {turn for turn, _, _ in conv_rows} - {None}
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        initials = [(role or "")[:1] for _, role, _ in conv_rows]
        illegal_transitions = sum(
            prev + curr not in ("su", "ua", "au") for prev, curr in pairwise(initials)
        )
        cost, audit, lines = brute_force_repair(conv_rows)
        violation_counts = map(
            find_violations(conv_rows).count, ("blank", "duplicate", "truncated")
        )
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        report.append(
            (conv_id, gaps, *violation_counts, illegal_transitions, cost, audit, digest)
        )
    return report


def make_edge_case_conversations(count: int, max_turns: int) -> list[tuple]:
    rng = random.Random(count)
    roles = [
        "user",
        "user",
        "assistant",
        "assistant",
        "system",
        "agent",
        "tool",
        "User",
        "",
        None,
    ]
    edge_case_texts = [None, "", " \t\n", "Same.", "Same.", " ", "Done!\r\n", "a. b"]

    def make_row(conv_id: int | None, turn: int) -> tuple:
        text = (
            rng.choice(edge_case_texts)
            if rng.random() < 0.3
            else f"é{rng.random()}" + rng.choice(["?", ". ", ""])
        )
        return (
            conv_id,
            rng.choice([None, turn, turn, turn, turn + 1, 2 * turn]),
            rng.choice(roles),
            text,
        )

    return [
        make_row(conv_id, turn)
        for conv_id in [None, *range(count)]
        for turn in range(rng.randint(1, max_turns))
    ]


def random_steps(seed: int, length: int) -> list[list[Transition]]:
    rng = random.Random(seed)
    return [
        [
            Transition(source, rng.randrange(3), rng.randrange(2), label)
            for source in range(3)
            for label in "yx"
        ]
        for _ in range(length)
    ]


@pytest.mark.parametrize(
    "modulus",
    [audit_trails.HASH_MODULUS, 3, 1],
    ids=["sound", "often colliding", "constant"],
)
def test_min_cost_paths_match_brute_force_despite_hash_collisions(monkeypatch, modulus):
    monkeypatch.setattr(audit_trails, "HASH_MODULUS", modulus)
    for seed in range(40):
        steps, scripts = random_steps(seed, 11), [(0, "", 0)]
        for step in steps:
            pairs = (
                (script, edge)
                for script, edge in product(scripts, step)
                if script[2] == edge.source
            )
            scripts = [
                (cost + edge.cost, labels + edge.label, edge.target)
                for (cost, labels, _), edge in pairs
            ]
        actual = {
            state: (path.cost, "".join(edge.label for edge in path.moves()))
            for state, path in find_min_cost_paths(steps, 0).items()
        }
        assert actual == {
            state: (cost, labels)
            for cost, labels, state in sorted(scripts, reverse=True)
        }


def test_tie_between_long_paths_is_broken_at_first_differing_label():
    disjoint_steps = [[Transition(1, 1, 0, "z"), Transition(2, 2, 0, "a")]] * 20_000
    steps = [
        [Transition(0, 2, 0, "b"), Transition(0, 1, 0, "a")],
        *disjoint_steps,
        [Transition(2, 0, 0, "a"), Transition(1, 0, 0, "z")],
    ]
    best_path = find_min_cost_paths(steps, 0)[0]
    assert [edge.label for edge in best_path.moves()[:2]] == ["a", "z"]
    assert len(best_path.ancestors) == 15


def test_composed_steps_visit_same_states_as_original_steps():
    for seed in range(40):
        steps = random_steps(seed, 20)
        composed_paths = find_min_cost_paths(
            [compose_steps(steps[start : start + 5]) for start in range(0, 20, 5)], 0
        )
        for state, path in find_min_cost_paths(steps, 0).items():
            assert [edge.target for edge in composed_paths[state].moves()] == [
                edge.target for edge in path.moves()[4::5]
            ]


def test_repair_applies_each_edit_type(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Hello!"),
        (1, 1, "assistant", "Hello!"),
    ]
    rows += [(1, 4, "tool", "What is"), (1, 5, "agent", "That.")]
    segments = repair_segments(make_df(spark, rows, SCHEMA))
    assert build_repair_report(segments).first()[:-1] == (1, 2, 0, 1, 1, 4, 8, "KIKDRK")
    turns = (
        explode_repaired_turns(segments)
        .orderBy("segment", "place")
        .select("edit", "turn", "role", "text")
    )
    assert [tuple(turn) for turn in turns.collect()] == [
        ("K", 0, "system", "Be brief."),
        ("I", None, "user", ""),
        ("K", 1, "assistant", "Hello!"),
        ("R", 4, "user", "What is"),
        ("K", 5, "agent", "That."),
    ]


def test_edge_case_repairs_match_brute_force(spark):
    rows = [*make_edge_case_conversations(400, 14), (-1, 0, "user", "long " * 500_000)]
    df = with_conflicting_columns(make_df(spark, rows, SCHEMA)).selectExpr(
        "*", "1 AS owner", "2 AS segment"
    )
    expected_ids_df = make_df(spark, [(None,), (1,), (-5,), (-5,)], "conv_id bigint")
    report = build_repair_report(repair_segments(df), expected_ids_df)
    assert_rows(report, expected_report(rows, {-5}))
    assert_scalable(get_physical_plan(report))


def test_segmented_repair_matches_unsegmented_repair(spark, any_size):
    rows = make_edge_case_conversations(60, 50)
    segments = repair_segments(
        make_df(spark, rows, SCHEMA).repartition(3), segment_rows=4
    ).checkpoint()
    assert_rows(build_repair_report(segments), expected_report(rows))
    assert all(
        len(audit.replace("I", "")) <= 4
        for (audit,) in segments.select("audit").collect()
    )
    turns = explode_repaired_turns(segments).orderBy("segment", "place").collect()
    for conv_id in {row[0] for row in rows}:
        assert re.fullmatch(
            "(s?(ua)+)?",
            "".join(turn.role[0] for turn in turns if turn.conv_id == conv_id),
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        build_repair_report(repair_segments(make_df(spark, [], SCHEMA))).collect() == []
    )


def test_job_writes_turns_consistent_with_report(spark, sample_dir, tmp_path):
    rows = [
        tuple(row)
        for row in spark.read.parquet(f"{sample_dir}/conversations.parquet").collect()
    ]
    expected = expected_report(rows)
    assert_rows(jobs.conversation_repairs(spark, sample_dir, str(tmp_path)), expected)
    turns = get_current_version(spark, tmp_path, "repaired_conversations").read_table(
        "turns"
    )
    assert turns.count() == sum(len(row[-2].replace("D", "")) for row in expected)
