"""Group near-duplicate documents with a multi-index Hamming join on their MinHash signatures.

Identical shingle sets are deduplicated into one ``node``, and nodes with the same index key share a bucket.
Nodes connected by signature matches form a ``cluster``; those connected by verified Jaccard matches form a ``group``.
A bucket or cluster may hold a third of the corpus, so its pairs are never materialized:

1. Compare each node with its bucket leaders. This takes linear time and resolves most clusters.
2. Prune nodes whose buckets contain no other group, or that share too few shingles with other groups.
3. Compare the remaining nodes within each bucket, tile by tile, to complete the clusters.
4. Find and verify candidate pairs from different groups within each cluster, tile by tile.

Aggregates are materialized before they are joined back, because only then can Spark split a skewed join key.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tablecraft.functions.columns import column
from tablecraft.llm.jaccard_join import SHINGLE_WORDS, THRESHOLD, bit_sets, shingle_sets
from tablecraft.llm.minhash import MultiIndex
from tablecraft.llm.scratch import Scratch
from tablecraft.llm.words import offsets, batch_by_bytes, text_array, iter_utf8_bytes
from tablecraft.operators.components import connected_components

# These only control how work is split across stages and tasks; they never affect the result.
LEADERS_TO_CONFIRM = 3
NODES_PER_TILE = 2048
SHINGLES_PER_TILE = 1 << 19

_EDGE_SCHEMA = "a bigint, b bigint"
Matcher = Callable[[int, np.ndarray], np.ndarray]


def minhash_components(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    key: str = "doc_id",
    index: MultiIndex | None = None,
) -> DataFrame:
    """Group near-duplicates, returning ``key``, ``n_shingles``, ``component_id`` and a ``kept`` flag per row.

    Each text becomes a set of shingles of ``shingle_words`` words, split on ASCII whitespace and with A-Z
    lowercased. Shorter texts yield one shingle, and long texts are not truncated. Two rows match if their
    signatures are within the ``index`` radius and the Jaccard similarity of their shingle sets is at least
    ``threshold``. The default index misses fewer than one in a million matches at the threshold.

    A component's id is its smallest key, and rows with that key are marked as kept. Null texts and texts without
    words never match. Duplicate rows and null or duplicate keys are processed normally, but a component's id is
    null only if all its keys are null. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    spark = docs.sparkSession
    index = index or MultiIndex.for_threshold(threshold)
    # This 128-bit hash is the join key for the second pass, since document keys may be null or duplicated.
    row_hash = struct(
        *(
            xxhash64(lit(half), column(key), "text").alias(half)
            for half in ("high", "low")
        )
    )
    texts = docs.select(column(key).alias("key"), row_hash.alias("origin"), "text")
    with Scratch.passing(spark) as scratch:
        signatures = scratch.store(_compute_signatures(texts, shingle_words, index))
        representative = F.min(struct("node", "origin", "signature")).alias("example")
        nodes = (
            signatures.filter("size > 0")
            .groupBy("digest", "size")
            .agg(F.min("key").alias("first"), representative)
        )
        nodes = scratch.store(nodes.select("digest", "size", "first", "example.*"))
        similarity_join = _Join(
            Fraction(threshold).limit_denominator(1_000_000),
            index,
            shingle_words,
            scratch,
        )
        components = similarity_join.components(
            nodes.select("node", "origin", "size", "signature"), texts
        )

        members = scratch.store(
            _with_component_labels(
                nodes.select("node", "digest", "first"), "node", components, "component"
            )
        )
        component_ids = scratch.store(
            members.groupBy("component").agg(F.min("first").alias("component_id"))
        )
        digest_components = scratch.store(
            members.join(component_ids, "component").select("digest", "component_id")
        )
        result = (
            signatures.filter("size > 0")
            .join(digest_components, "digest")
            .select("key", "size", "component_id")
        )
        result = result.union(
            signatures.filter("size = 0").select("key", "size", "key")
        )
        result = result.withColumn("kept", col("key").eqNullSafe(col("component_id")))
        return (
            Scratch.lasting(spark)
            .store(result)
            .toDF(key, "n_shingles", "component_id", "kept")
        )


@dataclass(frozen=True)
class _Join:
    threshold: Fraction
    index: MultiIndex
    shingle_words: int
    scratch: Scratch

    def components(self, signatures: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the connected component of each ``node`` that shares a bucket."""
        store = self.scratch.store
        postings = store(self._shared_buckets(signatures.select("node", "signature")))
        nodes = store(
            self._with_shingles(
                store(signatures.join(postings.select("node").distinct(), "node")),
                texts,
            )
        )
        leader_pairs = store(self._close_to_leaders(postings, nodes))
        labels = _with_component_labels(
            nodes.select("node"), "node", connected_components(leader_pairs), "cluster"
        )
        labels = store(
            _with_component_labels(
                labels,
                "node",
                connected_components(store(self._confirmed(leader_pairs, nodes))),
                "group",
            )
        )

        unresolved = (
            self._mixed(postings.join(labels, "node"), "bucket", "group")
            .select(labels.columns)
            .distinct()
        )
        candidates = store(
            self._with_enough_in_common(store(nodes.join(store(unresolved), "node")))
        )
        if candidates.isEmpty():
            return labels.select("node", "group")
        clusters = connected_components(
            store(self._close_clusters(postings, candidates))
        )
        edges = store(
            self._linked_groups(
                _with_component_labels(candidates, "cluster", clusters, "cluster")
            )
        )
        return _with_component_labels(
            labels, "group", connected_components(edges), "component"
        ).select("node", "component")

    def _shared_buckets(self, signatures: DataFrame) -> DataFrame:
        """Return ``bucket``, ``node`` and ``leader`` for buckets that may contain more than one node.

        Range partitioning splits a skewed bucket across tasks, and each split gets its own leader.
        """
        index = self.index

        def build_postings(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), 1024):
                    chunk = batch.slice(start, 1024)
                    keys = index.keys(_decode_signatures(chunk["signature"]))
                    yield pa.record_batch(
                        {
                            "bucket": keys.ravel(),
                            "node": np.repeat(chunk["node"], keys.shape[1]),
                        }
                    )

        postings = signatures.mapInArrow(
            build_postings, "bucket bigint, node bigint"
        ).repartitionByRange("bucket", "node")
        return postings.sortWithinPartitions("bucket").mapInArrow(
            _assign_bucket_leaders, "bucket bigint, node bigint, leader bigint"
        )

    def _with_shingles(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Add the full shingle sets. They are larger than the texts, so they are stored only for these nodes."""
        shingle_words = self.shingle_words

        @arrow_udf("binary")
        def encode_shingles(text_batch: pa.Array) -> pa.Array:
            return pa.array(
                [
                    shingles.tobytes()
                    for shingles in shingle_sets(text_batch, shingle_words)
                ],
                pa.binary(),
            )

        node_texts = (
            texts.join(nodes.select("origin", "node"), "origin")
            .select("node", "text")
            .dropDuplicates(["node"])
        )
        return (
            node_texts.join(nodes.drop("origin"), "node")
            .withColumn("shingles", encode_shingles("text"))
            .drop("text")
        )

    def _close_to_leaders(self, postings: DataFrame, nodes: DataFrame) -> DataFrame:
        """Pair each node ``a`` with up to ``LEADERS_TO_CONFIRM`` nearest leaders ``b`` within the Hamming radius."""

        @arrow_udf("int")
        def hamming_distance(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                (_decode_signatures(left) != _decode_signatures(right)).sum(
                    axis=1, dtype=np.int32
                )
            )

        pairs = (
            postings.filter("node != leader")
            .selectExpr("node AS a", "leader AS b")
            .distinct()
        )
        return (
            _join_pair_nodes(pairs, nodes, "signature")
            .select("a", "b", hamming_distance("of_a", "of_b").alias("distance"))
            .withColumn(
                "place",
                row_number().over(Window.partitionBy("a").orderBy("distance", "b")),
            )
            .filter(
                (col("place") <= LEADERS_TO_CONFIRM)
                & (col("distance") <= self.index.radius)
            )
            .select("a", "b")
        )

    def _confirmed(self, pairs: DataFrame, nodes: DataFrame) -> DataFrame:
        threshold = self.threshold

        @arrow_udf("boolean")
        def are_similar(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
            def meets_threshold(left: bytes, right: bytes) -> bool:
                combined = np.sort(np.frombuffer(left + right, np.uint64))
                return np.count_nonzero(
                    combined[1:] == combined[:-1]
                ) >= _min_required_overlap(len(combined), threshold)

            return pa.array(
                map(
                    meets_threshold,
                    iter_utf8_bytes(left_sets),
                    iter_utf8_bytes(right_sets),
                ),
                pa.bool_(),
            )

        return (
            _join_pair_nodes(pairs, nodes, "shingles")
            .filter(are_similar("of_a", "of_b"))
            .select("a", "b")
        )

    def _mixed(self, members: DataFrame, block_col: str, label: str) -> DataFrame:
        """Keep the rows whose ``block_col`` value occurs with more than one distinct ``label``."""
        mixed_blocks = (
            members.groupBy(block_col)
            .agg((F.min(label) != F.max(label)).alias("is_mixed"))
            .filter("is_mixed")
        )
        return members.join(
            self.scratch.store(mixed_blocks.select(block_col)), block_col, "left_semi"
        )

    def _with_enough_in_common(self, nodes: DataFrame) -> DataFrame:
        """Count each node's shingles shared with other groups as ``common``, and drop nodes with too few to match."""

        @arrow_udf("array<bigint>")
        def decode_shingles(encoded_sets: pa.Array) -> pa.Array:
            return _decode_shingle_sets(encoded_sets)

        shingles = nodes.select(
            "node", "group", explode(decode_shingles("shingles")).alias("shingle")
        )
        shared_counts = (
            self._mixed(shingles, "shingle", "group")
            .groupBy("node")
            .agg(count("*").alias("common"))
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        return nodes.join(shared_counts, "node").filter(
            col("common") * denominator >= col("size") * numerator
        )

    def _close_clusters(self, postings: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return enough edges ``a``, ``b`` to connect all clusters that have a signature match within a bucket."""
        index = self.index

        def build_matcher(members: pa.Table) -> Matcher:
            signatures = _decode_signatures(members["signature"])
            return lambda row, candidates: candidates[
                index.are_close(signatures[candidates], signatures[row])
            ]

        members = self._mixed(
            postings.join(nodes.select("node", "cluster"), "node"), "bucket", "cluster"
        )
        members = members.selectExpr(
            "node", "bucket AS unit", "cluster AS label", "1 AS weight"
        )
        return self._search(
            members, NODES_PER_TILE, nodes.select("node", "signature"), build_matcher
        )

    def _linked_groups(self, nodes: DataFrame) -> DataFrame:
        """Return enough edges ``a``, ``b`` to connect all groups that have a verified match within a cluster."""
        index, threshold = self.index, self.threshold

        def build_matcher(members: pa.Table) -> Matcher:
            signatures = _decode_signatures(members["signature"])
            bitmaps = bit_sets(_decode_shingle_sets(members["shingles"]))
            sizes = members["size"].to_numpy()
            shared_counts = members["common"].to_numpy()

            def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
                min_overlap = _min_required_overlap(sizes + sizes[row], threshold)
                candidates = candidates[
                    np.minimum(shared_counts[candidates], shared_counts[row])
                    >= min_overlap[candidates]
                ]
                candidates = candidates[
                    index.are_close(signatures[candidates], signatures[row])
                ]
                return candidates[
                    np.bitwise_count(bitmaps[candidates] & bitmaps[row]).sum(axis=1)
                    >= min_overlap[candidates]
                ]

            return find_matches

        weight = f"size + {SHINGLES_PER_TILE // NODES_PER_TILE} AS weight"
        members = self._mixed(nodes, "cluster", "group").selectExpr(
            "node", "cluster AS unit", "group AS label", weight
        )
        return self._search(
            members, SHINGLES_PER_TILE, nodes.drop("cluster", "group"), build_matcher
        )

    def _search(
        self,
        members: DataFrame,
        tile_weight: int,
        features: DataFrame,
        build_matcher: Callable[[pa.Table], Matcher],
    ) -> DataFrame:
        """Return edges between the ``label`` values of matching ``members``, using ``unit`` as the blocking key.

        Each block is hash-partitioned into tiles sized by ``weight``, and each tile pair is compared in one task using
        its nodes' ``features``. If the heaviest label fills a tile, it gets dedicated tiles that skip each other.
        """
        members = self.scratch.store(members)
        label_weights = members.groupBy("unit", "label").agg(
            F.sum("weight").alias("weight")
        )
        heaviest_label = F.max(struct("weight", "label")).alias("main")
        block_stats = self.scratch.store(
            label_weights.groupBy("unit").agg(
                F.sum("weight").alias("total"), heaviest_label
            )
        )
        num_dedicated = floor(col("main.weight") / tile_weight)
        num_mixed = ceil(col("total") / tile_weight) - num_dedicated
        is_dedicated = (col("label") == col("main.label")) & (num_dedicated > 0)
        node_hash = xxhash64("node")
        tile = (
            when(is_dedicated, num_mixed + pmod(node_hash, num_dedicated))
            .otherwise(pmod(node_hash, num_mixed))
            .alias("tile")
        )
        other_tiles = sequence(
            lit(0),
            when(is_dedicated, num_mixed).otherwise(num_mixed + num_dedicated) - 1,
        ).alias("partners")
        tile_pair = struct(
            "unit",
            least("tile", "partner").alias("low"),
            greatest("tile", "partner").alias("high"),
        )

        def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tile_rows in _iter_comparison_groups(batches):
                if edges := list(_spanning_edges(tile_rows, build_matcher(tile_rows))):
                    yield pa.record_batch(list(np.array(edges, np.int64).T), ["a", "b"])

        return (
            members.join(features, "node")
            .join(block_stats, "unit")
            .select("unit", "label", *features.columns, tile, other_tiles)
            .withColumn("partner", explode("partners"))
            .select(tile_pair.alias("meeting"), "tile", "label", *features.columns)
            .repartition(
                int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                "meeting",
            )
            .sortWithinPartitions("meeting.unit", "meeting")
            .mapInArrow(find_edges, _EDGE_SCHEMA)
            .distinct()
        )


def _compute_signatures(
    docs: DataFrame, shingle_words: int, index: MultiIndex
) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size``, ``digest`` and ``signature``, and add a unique ``node`` id."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in batch_by_bytes(iter_utf8_bytes(batch["text"])):
                sets = shingle_sets(text_array(texts), shingle_words)
                signatures = iter(
                    index.sign([shingles for shingles in sets if len(shingles)])
                )
                columns = {
                    **{
                        name: batch[name].slice(offset, len(sets))
                        for name in ("key", "origin")
                    },
                    "size": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                    "signature": pa.array(
                        [
                            next(signatures).tobytes() if len(shingles) else b""
                            for shingles in sets
                        ]
                    ),
                }
                offset += len(sets)
                yield pa.record_batch(columns)

    schema = docs.selectExpr(
        "key", "origin", "0L AS size", "X'' AS digest", "X'' AS signature"
    ).schema
    return docs.mapInArrow(hash_batches, schema).withColumn(
        "node", monotonically_increasing_id()
    )


def _with_component_labels(
    rows: DataFrame, on: str, components: DataFrame, name: str
) -> DataFrame:
    """Set column ``name`` to the component of join key ``on``, falling back to the key itself if unmatched."""
    return (
        rows.join(components.toDF(on, "found"), on, "left")
        .withColumn(name, coalesce("found", on))
        .drop("found")
    )


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame, name: str) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(
            nodes.selectExpr(f"node AS {side}", f"{name} AS of_{side}"), side
        )
    return pairs


def _assign_bucket_leaders(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign each bucket's smallest node in a batch as its leader.

    Singleton buckets are dropped, except at batch boundaries, where they may continue in an adjacent batch.
    """
    for batch in filter(len, batches):
        buckets = batch["bucket"].to_numpy()
        starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
        sizes = np.diff(starts, append=len(buckets))
        keep_mask = np.repeat(sizes > 1, sizes)
        keep_mask[[0, -1]] = True
        leaders = np.repeat(
            np.minimum.reduceat(batch["node"].to_numpy(), starts), sizes
        )
        yield batch.append_column("leader", pa.array(leaders)).filter(keep_mask)


def _iter_comparison_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per tile pair. The batches must be sorted by the tile pair key, ``meeting``."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        keys = np.column_stack(
            [field.to_numpy() for field in batch["meeting"].flatten()]
        )
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        return (
            (tuple(keys[start]), batch[start:end])
            for start, end in pairwise([0, *boundaries, len(batch)])
        )

    for _, chunks in groupby(
        (run for batch in filter(len, batches) for run in split_by_key(batch)),
        itemgetter(0),
    ):
        yield pa.Table.from_batches([chunk for _, chunk in chunks])


def _spanning_edges(members: pa.Table, matcher: Matcher) -> Iterator[tuple[int, int]]:
    """Yield edges for matches within one tile or between two, merging labels to skip already connected nodes."""
    tiles = members["tile"].to_numpy()
    labels = members["label"].to_numpy().copy()
    tile_pair = members["meeting"][0].as_py()
    right_rows = np.flatnonzero(tiles == tile_pair["high"])
    for position, row in enumerate(np.flatnonzero(tiles == tile_pair["low"])):
        candidates = (
            right_rows[position + 1 :]
            if tile_pair["low"] == tile_pair["high"]
            else right_rows
        )
        candidates = candidates[labels[candidates] != labels[row]]
        if len(candidates) and len(
            matched_labels := np.unique(labels[matcher(row, candidates)])
        ):
            yield from ((labels[row], label) for label in matched_labels)
            labels[np.isin(labels, matched_labels)] = labels[row]


def _min_required_overlap(
    combined_size: int | np.ndarray, threshold: Fraction
) -> int | np.ndarray:
    numerator, denominator = threshold.as_integer_ratio()
    return -(-combined_size * numerator // (denominator + numerator))


def _decode_signatures(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(
        b"".join(signatures.to_numpy(zero_copy_only=False)), np.uint16
    ).reshape(len(signatures), -1)


def _decode_shingle_sets(encoded_sets: pa.Array | pa.ChunkedArray) -> pa.ListArray:
    buffers = encoded_sets.to_numpy(zero_copy_only=False)
    list_offsets = offsets([len(buffer) // 8 for buffer in buffers]).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, np.frombuffer(b"".join(buffers), np.int64)
    )
