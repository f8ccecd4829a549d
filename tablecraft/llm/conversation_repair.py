"""Repair chat transcripts so that an optional system turn is followed by pairs of user and assistant turns.

Conversations are processed in segments with a bounded row count, and nearly all fit in one segment. For
longer conversations, each segment is first reduced to its minimum-cost transition between every pair of
grammar states. These summaries determine each segment's start and end state, so the segments can then be
repaired in parallel. The search only receives one symbol per row; the text stays in the JVM.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    array_remove,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    try_add,
    try_subtract,
    upper,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tablecraft.llm.audit_trails import Transition, compose_steps, find_min_cost_paths
from tablecraft.llm.scratch import Scratch
from tablecraft.operators.joins import Lookup, lookup_join
from tablecraft.operators.ordering import GROUP_SIZE, ORDINAL, with_running_totals

SEGMENT_ROWS = 1000
# Cost of each edit: keep a row (K), relabel its role (R), delete it (D), or insert an empty row (I).
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATION_COST = 1

FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT, _DONE = range(5)
# Maps each state to (expected role, next state).
_EXPECTED_TRANSITIONS = {
    _START: ("user", _AFTER_USER),
    _AFTER_SYSTEM: ("user", _AFTER_USER),
    _AFTER_USER: ("assistant", _AFTER_ASSISTANT),
    _AFTER_ASSISTANT: ("user", _AFTER_USER),
}
_CLOSING_INSERTS = {_START: 0, _AFTER_SYSTEM: 2, _AFTER_USER: 1, _AFTER_ASSISTANT: 0}
# A row's symbol is its role's initial ("o" for any other role), uppercased if the text is truncated.
_UNUSABLE, _END = "-", "$"
_SYMBOLS = "suaoSUAO" + _UNUSABLE + _END
_TRANSITIONS_SCHEMA = (
    "array<struct<source: int, target: int, cost: bigint, label: string>>"
)


def repair_segments(df: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Compute the minimum-cost repair of each conversation, given ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per segment with ``conv_id``, a zero-based ``segment`` index, ``is_split`` (whether the
    conversation has multiple segments), the ``COUNT_COLUMNS``, ``audit`` and the repaired ``turns``. The audit
    has one ``EDIT_COSTS`` code per edit. Cost ties are broken alphabetically on the whole conversation's audit.

    Each row gets the first fault that applies: ``blank`` if its text is null or whitespace, ``duplicate`` if
    an earlier row has the same role and text, or ``truncated`` if the text lacks terminal punctuation. Blank and
    duplicate rows are always deleted. ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role
    transitions between adjacent rows. Roles are compared by their first letter, and a null role is never valid.

    Rows are ordered by turn, then role and text, nulls first, so repeated rows count as duplicates. Rows with
    a null ``conv_id`` form one conversation. Texts and conversations may have any length, other columns are
    ignored, and empty input produces empty output.
    """
    if segment_rows < 2:
        raise ValueError("a segment must hold at least two rows")
    # Wrap the ID in a struct to get a null-safe join key.
    df = df.selectExpr(
        "struct(conv_id) AS owner", "bigint(turn) AS turn", "role", "text"
    )
    oversized_ids = Lookup.of(
        df.groupBy("owner").count().where(col("count") > segment_rows).drop("count"),
        "owner",
    )
    if not oversized_ids.size_in_bytes:
        return _apply_repairs(_collect_unsplit_conversations(df))
    unsplit_df = _collect_unsplit_conversations(oversized_ids.attach(df, "left_anti"))
    return _apply_repairs(unsplit_df).union(
        _apply_repairs(
            _split_conversations(oversized_ids.attach(df, "left_semi"), segment_rows)
        )
    )


def explode_repaired_turns(segments: DataFrame) -> DataFrame:
    """Explode the output of ``repair_segments`` into one row per turn, sortable by ``segment`` and ``place``.

    Each row has its ``edit``, ``role``, ``text`` and original ``turn``, which is null for inserted turns.
    """
    turns_df = segments.select(
        "conv_id", "segment", posexplode("turns").alias("place", "repaired")
    )
    return turns_df.select("conv_id", "segment", "place", "repaired.*")


def build_repair_report(
    segments: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate ``repair_segments`` output into ``COUNT_COLUMNS``, ``audit`` and ``repaired_sha256`` per conversation.

    The digest covers the repaired turns formatted as ``role:text`` lines. It must be computed sequentially,
    so the segments of a split conversation stream through a single task, one at a time. Any ``conv_id``
    in ``expected_df`` that has no rows is reported as an empty conversation.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    transcripts_df = segments.withColumn(
        "transcript", array_join(lines, "\n").cast("binary")
    ).drop("turns")
    digest = sha2("transcript", 256).alias("repaired_sha256")
    unsplit_df = transcripts_df.where("NOT is_split").select(
        "conv_id", *COUNT_COLUMNS, "audit", digest
    )
    schema = to_arrow_schema(unsplit_df.schema)
    sorted_split_df = (
        transcripts_df.where("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    report_df = unsplit_df.union(
        sorted_split_df.mapInArrow(
            lambda batches: _merge_segment_reports(batches, schema), unsplit_df.schema
        )
    )
    if expected_df is None:
        return report_df
    join_key = struct("conv_id").alias("owner")
    return (
        report_df.select(join_key, "*")
        .join(expected_df.select(join_key).distinct(), "owner", "full")
        .select(
            "owner.conv_id",
            *(zeroifnull(name).alias(name) for name in COUNT_COLUMNS),
            coalesce("audit", lit("")).alias("audit"),
            coalesce("repaired_sha256", sha2(lit(""), 256)).alias("repaired_sha256"),
        )
    )


def _collect_sorted_rows(seen_earlier: Column) -> Column:
    row = struct("turn", "role", "text", seen_earlier.alias("seen_earlier"))
    return sort_array(collect_list(row)).alias("rows")


def _collect_unsplit_conversations(df: DataFrame) -> DataFrame:
    conversations_df = (
        df.repartition("owner").groupBy("owner").agg(_collect_sorted_rows(lit(False)))
    )
    return conversations_df.selectExpr(
        "*",
        "0L AS segment",
        "false AS is_split",
        "true AS is_last",
        "CAST(NULL AS struct<turn: bigint, role: string>) AS before",
        f"{_START} AS source",
        f"{_DONE} AS target",
    ).transform(_detect_faults)


def _split_conversations(df: DataFrame, segment_rows: int) -> DataFrame:
    """Split conversations into segments, each with its preceding row (``before``) and ``source`` and ``target`` states."""
    content_hash = sha2(to_json(struct("role", sha2("text", 256).alias("text"))), 256)
    numbered_df = with_running_totals(
        df.withColumn("content", content_hash),
        ["turn", "role", "text"],
        group_by=["owner"],
    )
    numbered_df = numbered_df.withColumn(
        "segment", expr(f"({ORDINAL} - 1) DIV {segment_rows}")
    )
    first_seen_df = numbered_df.groupBy("owner", "content").agg(
        F.min(ORDINAL).alias("first")
    )
    boundaries_df = numbered_df.where(col(ORDINAL) % segment_rows == 0)
    boundaries_df = boundaries_df.selectExpr(
        "owner", "segment + 1 AS segment", "struct(turn, role) AS before"
    )
    is_last = F.max(col(ORDINAL) == col(GROUP_SIZE)).alias("is_last")
    segments = _detect_faults(
        lookup_join(numbered_df, first_seen_df, ["owner", "content"])
        .groupBy("owner", "segment")
        .agg(_collect_sorted_rows(col("first") < col(ORDINAL)), is_last)
    )

    @arrow_udf(_TRANSITIONS_SCHEMA)
    def summarize_segments(sequences: pa.Array) -> pa.Array:
        transition_table = _build_transition_table()
        return _transitions_to_arrow(
            compose_steps([transition_table[symbol] for symbol in sequence])
            for sequence in sequences.to_pylist()
        )

    summaries_df = segments.select(
        "owner", "segment", summarize_segments("letters").alias("step")
    )
    states_df = _resolve_boundary_states(
        summaries_df, segment_rows, Scratch.lasting(df.sparkSession)
    )
    resolved_df = segments.join(states_df, ["owner", "segment"]).join(
        boundaries_df, ["owner", "segment"], "left"
    )
    return resolved_df.withColumn("is_split", lit(True))


def _resolve_boundary_states(
    summaries_df: DataFrame, fan_in: int, scratch: Scratch
) -> DataFrame:
    """Find the ``source`` and ``target`` state of each segment's ``step`` in its conversation's optimal edit script.

    Groups of ``fan_in`` consecutive steps are summarised recursively until each conversation fits in one group.
    """

    def parse_steps(group: list) -> list[list[Transition]]:
        return [[Transition(**transition) for transition in step] for step in group]

    @arrow_udf(_TRANSITIONS_SCHEMA)
    def summarize_groups(groups: pa.Array) -> pa.Array:
        return _transitions_to_arrow(
            compose_steps(parse_steps(group.as_py())) for group in groups
        )

    @arrow_udf(_TRANSITIONS_SCHEMA)
    def find_optimal_paths(
        groups: pa.Array, sources: pa.Array, targets: pa.Array
    ) -> pa.Array:
        requests = zip(groups, sources.to_pylist(), targets.to_pylist())
        return _transitions_to_arrow(
            find_min_cost_paths(parse_steps(group.as_py()), start)[end].moves()
            for group, start, end in requests
        )

    sorted_steps = sort_array(collect_list(struct("segment", "step")))["step"].alias(
        "steps"
    )
    groups_df = summaries_df.groupBy(
        "owner", expr(f"segment DIV {fan_in}").alias("run")
    ).agg(sorted_steps)
    groups_df = scratch.store(groups_df.withColumnRenamed("run", "segment"))
    if groups_df.where("segment > 0").isEmpty():
        groups_df = groups_df.withColumns({"source": lit(_START), "target": lit(_DONE)})
    else:
        group_summaries_df = groups_df.select(
            "owner", "segment", summarize_groups("steps").alias("step")
        )
        groups_df = groups_df.join(
            _resolve_boundary_states(group_summaries_df, fan_in, scratch),
            ["owner", "segment"],
        )
    transitions_df = groups_df.select(
        "owner",
        "segment",
        posexplode(find_optimal_paths("steps", "source", "target")).alias(
            "place", "move"
        ),
    )
    return transitions_df.selectExpr(
        "owner", f"segment * {fan_in} + place AS segment", "move.source", "move.target"
    )


def _detect_faults(segments: DataFrame) -> DataFrame:
    """Add the per-row ``faults`` and the ``letters`` column, which encodes each row as one symbol for the search."""

    def classify_fault(row: Column, index: Column) -> Column:
        seen_in_segment = array_position("contents", get("contents", index)) <= index
        return (
            when(row["text"].isNull() | ~row["text"].rlike(r"[^ \t-\r]"), "blank")
            .when(row["seen_earlier"] | seen_in_segment, "duplicate")
            .when(~row["text"].rlike(r"[.!?][ \t-\r]*+\z"), "truncated")
        )

    def encode_row(row: Column, fault: Column) -> Column:
        initial = when(
            _role_initial(row["role"]).isin("s", "u", "a"), _role_initial(row["role"])
        ).otherwise("o")
        return (
            when(fault.isNull(), initial)
            .when(fault == "truncated", upper(initial))
            .otherwise(_UNUSABLE)
        )

    symbols = concat_ws(
        "", zip_with("rows", "faults", encode_row), when(col("is_last"), _END)
    )
    return (
        segments.withColumn("contents", arrays_zip("rows.role", "rows.text"))
        .withColumn("faults", transform("rows", classify_fault))
        .withColumn("letters", symbols)
    )


def _apply_repairs(segments: DataFrame) -> DataFrame:
    @arrow_udf("array<struct<edit: string, row: int, role: string>>")
    def find_optimal_edits(requests: pa.Array) -> pa.Array:
        transition_table = _build_transition_table()
        encoded_requests = pc.dictionary_encode(requests)
        scripts = (
            find_min_cost_paths(
                map(transition_table.get, request[2:]), int(request[0])
            )[int(request[1])].moves()
            for request in encoded_requests.dictionary.to_pylist()
        )
        edit_type = pa.struct(
            {"edit": pa.string(), "row": pa.int32(), "role": pa.string()}
        )
        return pa.array(
            [list(_parse_edit_script(script)) for script in scripts],
            pa.list_(edit_type),
        ).take(encoded_requests.indices)

    def build_turn(edit: Column) -> Column:
        row = get("rows", edit["row"])
        role = coalesce(edit["role"], row["role"])
        text = coalesce(row["text"], lit(""))
        return struct(
            edit["edit"].alias("edit"),
            row["turn"].alias("turn"),
            role.alias("role"),
            text.alias("text"),
        )

    def get_previous(index: Column, field: str) -> Column:
        return when(index > 0, get("rows", index - 1)[field]).otherwise(
            col("before")[field]
        )

    def count_missing_turns(row: Column, index: Column) -> Column:
        return greatest(
            try_subtract(row["turn"], get_previous(index, "turn")) - 1, lit(0)
        )

    def is_illegal(row: Column, index: Column) -> Column:
        role_pair = concat_ws(
            "", _role_initial(get_previous(index, "role")), _role_initial(row["role"])
        )
        return ((index > 0) | isnotnull("before")) & ~role_pair.isin("su", "ua", "au")

    def compute_edit_cost(edit: Column) -> Column:
        stays_truncated = (edit["edit"] != "D") & (
            get("faults", edit["row"]) == "truncated"
        )
        base_cost = coalesce(
            *(
                when(edit["edit"] == edit_code, cost)
                for edit_code, cost in EDIT_COSTS.items()
            )
        )
        return base_cost + when(stays_truncated, TRUNCATION_COST).otherwise(0)

    counts = {
        "gaps": _array_sum(transform("rows", count_missing_turns)),
        **{
            name: size("faults") - size(array_remove("faults", name)) for name in FAULTS
        },
        "illegal": size(F.filter("rows", is_illegal)),
        "cost": _array_sum(transform("edits", compute_edit_cost)),
    }
    return segments.withColumn(
        "edits", find_optimal_edits(concat_ws("", "source", "target", "letters"))
    ).select(
        "owner.conv_id",
        "segment",
        "is_split",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        array_join("edits.edit", "").alias("audit"),
        transform(
            F.filter("edits", lambda edit: edit["edit"] != "D"), build_turn
        ).alias("turns"),
    )


def _role_initial(role: Column) -> Column:
    return substring(role, 1, 1)


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: try_add(acc, x))


def _build_transition_table() -> dict[str, list[Transition]]:
    return {
        symbol: [
            transition
            for state in _EXPECTED_TRANSITIONS
            for transition in _iter_transitions(symbol, state)
        ]
        for symbol in _SYMBOLS
    }


def _iter_transitions(symbol: str, state: int) -> Iterator[Transition]:
    """Yield the candidate transitions that consume ``symbol`` from ``state``.

    Two consecutive inserts before a row are never optimal, and an insert before a deletion never wins a tie.
    """
    if symbol == _END:
        yield Transition(
            state,
            _DONE,
            _CLOSING_INSERTS[state] * EDIT_COSTS["I"],
            _CLOSING_INSERTS[state] * "I",
        )
        return
    yield Transition(state, state, EDIT_COSTS["D"], "D")
    if symbol == _UNUSABLE:
        return
    truncation_penalty = TRUNCATION_COST * symbol.isupper()
    if state == _START and symbol.lower() == "s":
        yield Transition(
            state, _AFTER_SYSTEM, EDIT_COSTS["K"] + truncation_penalty, "K"
        )
    for insert_prefix, current_state in (
        ("", state),
        ("I", _EXPECTED_TRANSITIONS[state][1]),
    ):
        role, next_state = _EXPECTED_TRANSITIONS[current_state]
        label = insert_prefix + ("K" if role.startswith(symbol.lower()) else "R")
        yield Transition(
            state,
            next_state,
            sum(map(EDIT_COSTS.get, label)) + truncation_penalty,
            label,
        )


def _parse_edit_script(
    script: Iterable[Transition],
) -> Iterator[tuple[str, int | None, str | None]]:
    """Yield (edit code, row index, assigned role) for each edit in the script."""
    for index, transition in enumerate(script):
        state = transition.source
        for edit_code in transition.label:
            role, state = _EXPECTED_TRANSITIONS[state]
            yield edit_code, None if edit_code == "I" else index, (
                role if edit_code in "IR" else None
            )


def _transitions_to_arrow(transition_lists: Iterable[list[Transition]]) -> pa.Array:
    transition_type = pa.struct(
        {
            "source": pa.int32(),
            "target": pa.int32(),
            "cost": pa.int64(),
            "label": pa.string(),
        }
    )
    return pa.array(
        [list(map(tuple, transitions)) for transitions in transition_lists],
        pa.list_(transition_type),
    )


def _merge_segment_reports(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive segments with the same ``conv_id`` into one report row."""
    segments = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for conv_id, conv_segments in groupby(segments, itemgetter("conv_id")):
        counts = Counter()
        audits = []
        digest = hashlib.sha256()
        separator = b""
        for segment in conv_segments:
            counts.update({name: segment[name] or 0 for name in COUNT_COLUMNS})
            audits.append(segment["audit"])
            if segment["transcript"]:
                digest.update(separator + segment["transcript"])
                separator = b"\n"
        row = {
            "conv_id": conv_id,
            **counts,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([row], schema)
