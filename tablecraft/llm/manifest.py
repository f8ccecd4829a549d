"""Merkle manifest for a table: a single root hash over all rows and an inclusion proof per row.

Conditional aggregates pivot each parent's children into one column per slot. The parent is the hash of
all these columns, and a child's siblings are the columns other than its own. A block of adjacent nodes
contains complete subtrees, so one shuffle covers many levels, and only the block roots feed the next
round. No group, however large, is collected into a single task.

Proofs get longer as the table grows, but only above the block level, where all rows in a block share
the same steps. Those steps are stored once per block and joined to each row after its last shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from tablecraft.functions.columns import column
from tablecraft.llm.scratch import Scratch
from tablecraft.operators.joins import Lookup, lookup_join, salted_join
from tablecraft.operators.ordering import GROUP_SIZE, ORDINAL, with_running_totals
from tablecraft.operators.partitioning import KeySpread

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Minimum block size in nodes. Affects only the number of shuffles, never the result.
BLOCK_NODES = 1024

_BLOCK_KEYS = ["tree", "block"]
_EMPTY_PROOF_SQL = "CAST(array() AS array<struct<left: string, right: string>>)"


@dataclass(frozen=True)
class Manifest:
    """Merkle manifest ``entries`` for a table. Rows are hashed from ``fields``; the first field is the key.

    Each entry has the row's ``key``, ``group``, 1-based ``position`` in the group and ``leaf`` hash, the group's
    ``subroot``, the ``root``, and a ``proof`` listing the ``left`` and ``right`` siblings from leaf to root.
    All hashes are hex-encoded SHA-256, and a parent is the hash of its children's concatenated hex strings.
    """

    entries: DataFrame
    fields: Sequence[str] = DOCUMENT_FIELDS
    _blocks: "_Blocks | None" = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        group: str = "lang",
        fanout: int = 2,
    ) -> "Manifest":
        """Build a Merkle tree per ``group`` from its rows sorted by key, then a top-level tree over their roots.

        Each level hashes batches of ``fanout`` nodes (the last may be smaller) until one node remains.
        Null is a valid key or group and sorts first. Rows with the same key are ordered by leaf hash,
        and duplicate rows each get their own leaf. Values are hashed in full regardless of length,
        other columns are ignored, and empty input produces no entries.
        """
        if fanout < 2:
            raise ValueError("the fanout must be at least 2")
        tree = _Tree(fanout, Scratch.lasting(rows.sparkSession))
        # Wrap the group in a struct to make joins on it null-safe.
        tree_key = struct(column(group).alias("name")).alias("tree")
        with Scratch.passing(rows.sparkSession) as scratch:
            leaves = scratch.store(
                rows.select(
                    column(fields[0]).alias("key"), leaf(fields).alias("leaf"), tree_key
                )
            )
            leaves = with_running_totals(leaves, ["key", "leaf"], group_by=["tree"])
        paths, block_roots = tree.climb_blocks(
            leaves.selectExpr("*", f"{ORDINAL} - 1 AS index", "leaf AS node")
        )
        upper_paths, subroots = tree.climb(block_roots)

        subroots = with_running_totals(
            subroots.selectExpr("tree AS member", "node AS subroot", "node"), ["member"]
        )
        group_proofs, _ = tree.climb(
            subroots.selectExpr("*", f"{ORDINAL} - 1 AS index", "0 AS tree")
        )
        group_proofs = group_proofs.selectExpr(
            "member AS tree", "subroot", "node AS root", "proof AS above"
        )
        shared = Lookup.of(group_proofs, "tree", keys_like=block_roots).attach(
            upper_paths, "inner"
        )
        shared = shared.selectExpr(
            "tree", "index AS block", "subroot", "root", "concat(proof, above) AS above"
        )
        paths = paths.selectExpr(
            *_BLOCK_KEYS,
            "key",
            "tree.name AS group",
            f"{ORDINAL} AS position",
            "leaf",
            "proof",
        )
        blocks = _Blocks(paths, Lookup.of(shared, _BLOCK_KEYS))
        columns = ["key", "group", "position", "leaf", "subroot", "root", "proof"]
        return cls(blocks.completed(paths).select(*columns), fields, blocks)

    def verify(self, rows: DataFrame) -> DataFrame:
        """Return each row's entry, the ``folded_root`` computed from the row and its proof, and a ``verified`` flag.

        A modified row matches the first entry with its key and fails verification. A row with an unknown key
        gets null entry columns and also fails. A proof checks inclusion only, not how often a row occurs.
        """
        blocks = self._blocks or _Blocks.of(self.entries)
        # The leaf hash includes the key, so leaves only need comparing for keys with multiple entries.
        encoded_key = _length_prefixed("key").alias("name")
        first = F.min(struct(*_BLOCK_KEYS, "position"))
        entries = blocks.paths.select("*", encoded_key)
        by_key = Lookup.of(
            entries.groupBy("name").agg(
                first.alias("entry"), F.count("*").alias("entries")
            ),
            "name",
        )
        duplicates = lookup_join(
            entries,
            by_key.table.filter("entries > 1").select("name"),
            "name",
            "left_semi",
        )
        by_leaf = Lookup.of(
            duplicates.groupBy(col("leaf").alias("given")).agg(
                first.alias("equal_entry")
            ),
            "given",
        )

        scratch = Scratch.lasting(rows.sparkSession)
        hashed = scratch.store(
            rows.select(
                column(self.fields[0]).alias("key"), leaf(self.fields).alias("given")
            )
        )
        hashed = hashed.select("*", encoded_key)
        hashed = by_key.expecting(hashed).attach(by_leaf.attach(hashed))
        hashed = scratch.store(
            hashed.select(
                "key", "given", coalesce("equal_entry", "entry").alias("entry")
            )
        )
        return (
            blocks.attach(hashed.select("key", "given", "entry.*"))
            .select(
                *self.entries.columns,
                fold(col("given"), col("proof")).alias("folded_root"),
            )
            .withColumn(
                "verified", coalesce(col("folded_root") == col("root"), lit(False))
            )
        )

    def changes(self, later: "Manifest") -> DataFrame:
        """Return each ``key`` whose rows differ in a ``later`` manifest, with ``rows_before`` and ``rows_after``.

        Unlike ``verify``, this also detects missing and duplicated rows. ``change`` is ``added`` for a new
        key, ``removed`` for a deleted key, and ``changed`` otherwise. Null is treated as a regular key.
        Groups with matching subroots have identical leaves, so only the other groups' leaves are compared.
        """
        if tuple(self.fields) != tuple(later.fields):
            raise ValueError("the manifests hash different fields")
        scratch = Scratch.lasting(self.entries.sparkSession)
        unchanged = Lookup.of(
            self.entries.select("subroot").intersect(later.entries.select("subroot")),
            "subroot",
        )
        before = self.entries.selectExpr(
            "struct(key) AS owner", "leaf", "subroot", "true AS is_before"
        )
        combined = before.union(
            later.entries.selectExpr("struct(key)", "leaf", "subroot", "false")
        )
        counts = count_if("is_before").alias("rows_before"), count_if(
            ~col("is_before")
        ).alias("rows_after")

        leaf_counts = (
            unchanged.attach(combined, "left_anti")
            .groupBy("owner", "leaf")
            .agg(*counts)
        )
        changed_keys = scratch.store(
            leaf_counts.filter("rows_before != rows_after").select("owner").distinct()
        )
        key_counts = (
            Lookup.of(changed_keys, "owner")
            .attach(combined, "left_semi")
            .groupBy("owner")
            .agg(*counts)
        )
        change = "CASE 0 WHEN rows_before THEN 'added' WHEN rows_after THEN 'removed' ELSE 'changed' END AS change"
        return key_counts.selectExpr("owner.key", change, "rows_before", "rows_after")


def leaf(fields: Sequence[str]) -> Column:
    """Return a row's leaf hash. Each value is encoded as ``<byte length>:<text>``, or ``-`` if null."""
    return sha2(concat(*map(_length_prefixed, fields)), 256)


def _length_prefixed(name: str) -> Column:
    text = column(name).cast("string")
    return coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))


def fold(start: Column, proof: Column) -> Column:
    """Compute the root hash from the leaf hash ``start`` and its inclusion proof."""
    return aggregate(
        proof,
        start,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def concat_siblings(proof: Column) -> Column:
    """Concatenate a proof's sibling hashes into one string, level by level and left to right."""
    return array_join(
        transform(proof, lambda step: concat(step["left"], step["right"])), ""
    )


@dataclass(frozen=True)
class _Blocks:
    """Entries split into per-row ``paths`` and per-block ``shared`` data, joined on ``tree`` and ``block``."""

    paths: DataFrame
    shared: Lookup | None = None

    @classmethod
    def of(cls, entries: DataFrame) -> "_Blocks":
        """Assign blocks to entries that are already complete, such as those loaded from storage."""
        return cls(
            entries.selectExpr(
                "*",
                "struct(group) AS tree",
                f"(position - 1) DIV {BLOCK_NODES} AS block",
            )
        )

    def completed(self, paths: DataFrame) -> DataFrame:
        """Return ``paths`` with their ``subroot``, ``root`` and full ``proof``."""
        if self.shared is None:
            return paths
        return (
            self.shared.attach(paths, even_keys=True)
            .withColumn("proof", concat("proof", "above"))
            .drop("above")
        )

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add the entry columns, except the key, by ``tree``, ``block`` and ``position``; nulls if unmatched.

        A join would scatter adjacent entries, which share sibling hashes. Instead, rows and paths are unioned
        and partitioned by block so the repeated hashes compress, and a window copies each path to its rows.
        Only hot blocks, those referenced by too many rows, use a salted join.
        """
        join_keys = [*_BLOCK_KEYS, "position"]
        paths = self.paths.drop("key")
        combined = rows.withColumn("is_asking", lit(True)).unionByName(
            paths, allowMissingColumns=True
        )
        # A path has one proof step per level of its block.
        spread = KeySpread.of(
            combined, _BLOCK_KEYS, growth=expr(f"IF(is_asking, 1, log2({BLOCK_NODES}))")
        )

        value_cols = [name for name in paths.columns if name not in join_keys]
        fill_exprs = {
            name: F.first(name, ignorenulls=True).over(Window.partitionBy(*join_keys))
            for name in value_cols
        }
        partitioned = combined.filter(~spread.is_hot).repartition(
            spread.tasks, *_BLOCK_KEYS
        )
        filled = (
            partitioned.withColumns(fill_exprs).filter("is_asking").drop("is_asking")
        )
        joined = salted_join(
            rows.filter(spread.is_hot),
            self.completed(paths.filter(spread.is_hot)),
            join_keys,
        )
        return self.completed(filled).unionByName(joined)


@dataclass(frozen=True)
class _Tree:
    fanout: int
    scratch: Scratch

    def climb(self, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return ``(paths, roots)``. Each path is an input row with a ``proof`` and its tree's root as ``node``.

        ``index`` is a node's 0-based position among the ``GROUP_SIZE`` nodes of its ``tree``.
        """
        return self._climb(nodes, self._tallest(nodes))

    def climb_blocks(self, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Like ``climb``, but stop at each ``block`` root. The block roots are indexed as input for ``climb``."""
        return self._climb_levels(
            nodes, min(self._tallest(nodes), self._height(BLOCK_NODES))
        )

    def _climb(self, nodes: DataFrame, height: int) -> tuple[DataFrame, DataFrame]:
        levels = min(height, self._height(BLOCK_NODES))
        paths, block_roots = self._climb_levels(nodes, levels)
        if levels == height:
            return paths, block_roots.select("tree", "node")
        upper_paths, roots = self._climb(block_roots, height - levels)
        upper_paths = Lookup.of(
            upper_paths.selectExpr("tree", "index AS block", "node", "proof AS above"),
            _BLOCK_KEYS,
        )
        paths = upper_paths.attach(paths.drop("node"), "inner", even_keys=True)
        return paths.withColumn("proof", concat("proof", "above")).drop("above"), roots

    def _climb_levels(
        self, nodes: DataFrame, levels: int
    ) -> tuple[DataFrame, DataFrame]:
        span = self.fanout**levels
        paths = nodes.selectExpr("*", f"index DIV {span} AS block").repartition(
            *_BLOCK_KEYS
        )
        parents = {
            f"parent_{level}": expr(f"index DIV {self.fanout ** (level + 1)}")
            for level in range(levels)
        }
        paths = paths.withColumns(parents)
        for level in range(levels):
            paths = self._with_parent(paths, level, ancestors=list(parents)[level:])
        step_cols = [f"step_{level}" for level in range(levels)]
        proof = (
            array_compact(array(*step_cols)) if step_cols else expr(_EMPTY_PROOF_SQL)
        )
        paths = self.scratch.store(paths.withColumn("proof", proof).drop(*step_cols))

        roots = paths.filter(col("index") % span == 0)
        roots = roots.selectExpr(
            "tree",
            "node",
            "block AS index",
            f"({GROUP_SIZE} - 1) DIV {span} + 1 AS {GROUP_SIZE}",
        )
        return paths, roots

    def _with_parent(
        self, paths: DataFrame, level: int, ancestors: Sequence[str]
    ) -> DataFrame:
        """Replace each ``node`` with its parent hash and record its siblings, unless it is already the root.

        The ``ancestors`` columns hold the indexes of a row's parent and higher ancestors. The window partitions by
        all of them, top down, so every level reuses the lowest level's sort and proof steps are never sorted.
        """
        subtree_size = self.fanout**level
        slots = range(self.fanout)
        paths = paths.selectExpr(
            "*", f"index DIV {subtree_size} % {self.fanout} AS slot"
        )
        slot = col("slot")
        sibling_window = Window.partitionBy(*_BLOCK_KEYS, *reversed(ancestors))
        children = {
            f"child_{i}": F.max(when(slot == i, col("node"))).over(sibling_window)
            for i in slots
        }
        left = concat_ws(
            "", *(when(slot > i, col(child)) for i, child in enumerate(children))
        )
        right = concat_ws(
            "", *(when(slot < i, col(child)) for i, child in enumerate(children))
        )
        has_parent = col(GROUP_SIZE) > subtree_size
        parent_exprs = {
            "node": when(has_parent, sha2(concat_ws("", *children), 256)).otherwise(
                col("node")
            ),
            f"step_{level}": when(
                has_parent, struct(left.alias("left"), right.alias("right"))
            ),
        }
        return (
            paths.withColumns(children)
            .withColumns(parent_exprs)
            .drop("slot", ancestors[0], *children)
        )

    def _tallest(self, nodes: DataFrame) -> int:
        return self._height(nodes.agg(F.max(GROUP_SIZE)).first()[0] or 1)

    def _height(self, num_nodes: int) -> int:
        return next(height for height in count() if self.fanout**height >= num_nodes)
