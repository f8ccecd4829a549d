"""Near-duplicate document detection using an exact Jaccard join of word shingles on PartEnum signatures.

The join never enumerates the pairs within a group, since one group may hold a third of the corpus:

1. Filter out documents with too many shingles that occur nowhere else, and deduplicate identical sets.
2. Compare each set with the most representative sets that share its short signatures, in linear time.
   Matches connect most of each group, and near misses cluster groups into families of related texts.
3. Verify each family in tiles of bitsets, since related texts share most signatures whether or not they
   match. Pairs within a group are redundant and are skipped, as are near misses with too little overlap
   to match even the smallest eligible set in their family.
4. Probe the other families with each set's rarest long signatures, and verify the set against families
   that match several probes. Every smaller matching set passes this filter, so the result is exact
   regardless of what step 2 missed.

Hot shingles, signatures and groups are aggregated before the shuffle. The aggregates are materialized
before being joined back, because only then can Spark split a skewed join key across tasks.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    floor,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tablecraft.functions.columns import column
from tablecraft.llm.blocks import Blocks
from tablecraft.llm.part_enum import PartEnum
from tablecraft.llm.scratch import Scratch
from tablecraft.llm.sketch import estimate_repeats, may_repeat
from tablecraft.llm.words import (
    WHITE_SPACE,
    Words,
    offsets,
    concat_ranges,
    batch_by_bytes,
    iter_utf8_bytes,
)
from tablecraft.operators.components import connected_components

SHINGLE_WORDS = 5
THRESHOLD = 0.75

# Tuning parameters: these affect how work is distributed across steps and tasks, never the result.
CANDIDATE_SIGNATURES = 12
LEADERS_PER_SET = 2
NEAR_MISS_RATIO = Fraction(1, 2)
# A candidate must match one probe, plus one per SHINGLES_PER_PROBE_MATCH shingles, up to MAX_PROBE_MATCHES.
SHINGLES_PER_PROBE_MATCH = 20
MAX_PROBE_MATCHES = 3
MEMBERS_PER_LOT = 256
SHINGLES_PER_TILE = 1 << 19
SHINGLES_PER_SMALLEST_TILE = 1 << 16
# Fixed overhead, in shingles, added to each set's weight. This also bounds the number of sets per tile.
_PER_SET_OVERHEAD = 256


def jaccard_components(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    key: str = "doc_id",
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``component_id``, the smallest key in its connected component.

    Texts are split on ASCII whitespace, ASCII-lowercased and converted to sets of ``shingle_words``-word
    shingles; a shorter text is a single shingle. Two rows match if their Jaccard similarity is at least
    ``threshold``. Null texts and texts without words never match. Rows with null or duplicate keys are
    processed normally, but ``component_id`` is null only if every key in the component is null. Texts are
    never truncated, other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    join = _Join.at(threshold)
    with Scratch.passing(spark) as scratch:
        with Scratch.passing(spark) as text_scratch:
            blocks = Blocks.of(docs.select(column(key), "text"), text_scratch)
            profiles = scratch.store(
                _build_set_profiles(blocks, shingle_words, join.threshold, key)
            )
        rows = join.with_first_rows(profiles, scratch).select(
            "key", "size", "first.key"
        )
        return Scratch.lasting(spark).store(
            rows.toDF(key, "n_shingles", "component_id")
        )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    key: str = "doc_id",
) -> DataFrame:
    """Keep the row with the smallest key, unchanged, from each component of ``jaccard_components``.

    Null keys sort last, and ties go to the first row. Rows without words are always kept.
    """
    spark = docs.sparkSession
    join = _Join.at(threshold)
    result_scratch = Scratch.lasting(spark)
    blocks = Blocks.of(docs, result_scratch)
    with Scratch.passing(spark) as scratch:
        rows = join.with_first_rows(
            scratch.store(
                _build_set_profiles(blocks, shingle_words, join.threshold, key)
            ),
            scratch,
        )
        duplicates = result_scratch.store(
            rows.filter("row != first.row").select("block", "row")
        )
    return blocks.without(duplicates)


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes."""
    sets = []
    for batch in batch_by_bytes(iter_utf8_bytes(texts)):
        words = Words(batch, WHITE_SPACE, lower_case=True)
        widths = np.minimum(words.counts, shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.first[:-1], counts)
        hashes = words.fingerprints(starts, starts + np.repeat(widths, counts))[0]
        for start, end in pairwise(offsets(counts)):
            ordered = np.sort(hashes[start:end])
            sets.append(
                np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
            )
    return sets


@dataclass(frozen=True)
class _Join:
    """The steps of the Jaccard similarity join.

    A ``node`` is a distinct shingle set, a ``group`` is a set of nodes known to be connected, and a
    ``family`` is a union of groups.
    """

    threshold: Fraction

    @classmethod
    def at(cls, threshold: float) -> "_Join":
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        return cls(Fraction(threshold).limit_denominator(1_000_000))

    def with_first_rows(self, profiles: DataFrame, scratch: Scratch) -> DataFrame:
        """Add ``first``, the key and row id of each component's first row, and drop ``shingles``.

        ``profiles`` is the output of ``_build_set_profiles``.
        """
        sort_key = struct(isnull("key").alias("last"), "key", "row")
        matchable = profiles.filter("digest IS NOT NULL")
        with Scratch.passing(scratch.spark) as step_scratch:
            sets = step_scratch.store(
                matchable.groupBy("digest", "size", "shared")
                .agg(
                    F.min(sort_key).alias("first"),
                    any_value("shingles").alias("shingles"),
                )
                .withColumn("node", monotonically_increasing_id())
            )
            grouped = scratch.store(self._gathered(sets, step_scratch))
        with Scratch.passing(scratch.spark) as step_scratch:
            merged = connected_components(
                step_scratch.store(self._links_between_groups(grouped, step_scratch))
            )
            merged = scratch.store(merged.toDF("group", "component"))

        members = grouped.join(merged, "group", "left").withColumn(
            "component", coalesce("component", "group")
        )
        members = scratch.store(members.select("digest", "first", "component"))
        first_rows = scratch.store(
            members.groupBy("component").agg(F.min("first").alias("first"))
        )
        labelled = matchable.join(
            members.drop("first").join(first_rows, "component").drop("component"),
            "digest",
        )
        return labelled.unionByName(
            profiles.filter("digest IS NULL").withColumn("first", sort_key)
        ).drop("shingles")

    def _gathered(self, sets: DataFrame, scratch: Scratch) -> DataFrame:
        """Assign each node a ``group`` and ``family`` by comparing it with the leaders of its signatures."""
        scored_sets = sets.select(
            "node", (col("shared") / col("size")).alias("typicality"), "shingles"
        )
        signatures = scratch.store(_candidate_signatures(scored_sets, self.threshold))
        # Range partitioning splits each hot signature at different boundaries, and every split gets its own leader.
        sort_keys = ["signature", xxhash64("signature", "node")]
        signatures = signatures.select(
            "signature", "node", "typicality"
        ).repartitionByRange(*sort_keys)
        votes = signatures.sortWithinPartitions(*sort_keys).mapInArrow(
            _elect_leaders, "a bigint, b bigint"
        )
        rank_window = Window.partitionBy("a").orderBy(desc("count"), "b")
        pairs = (
            votes.repartition("a")
            .groupBy("a", "b")
            .count()
            .withColumn("place", row_number().over(rank_window))
        )
        related = scratch.store(
            pairs.filter(col("place") <= LEADERS_PER_SET)
            .join(sets.selectExpr("node AS a", "shingles"), "a")
            .join(sets.selectExpr("node AS b", "shingles AS other_shingles"), "b")
            .filter(_Join(self.threshold * NEAR_MISS_RATIO)._similar())
            .select("a", "b", self._similar().alias("is_link"))
        )
        for name, edges in (("group", related.filter("is_link")), ("family", related)):
            labels = connected_components(edges).toDF("node", name)
            sets = sets.join(labels, "node", "left").withColumn(
                name, coalesce(name, "node")
            )
        return sets

    def _links_between_groups(self, grouped: DataFrame, scratch: Scratch) -> DataFrame:
        """Return enough edges ``a``, ``b`` to connect any two groups that have a matching pair of nodes."""
        nodes = scratch.store(self._outward_nodes(grouped, scratch))
        if nodes.isEmpty():
            return nodes.selectExpr("group AS a", "group AS b")
        nodes = scratch.store(nodes.join(self._families(nodes, scratch), "family"))
        candidates = nodes.filter(self._is_open()).filter("weight > main.weight")
        return self._links_within_families(candidates).union(
            self._links_between_families(nodes, scratch)
        )

    def _families(self, nodes: DataFrame, scratch: Scratch) -> DataFrame:
        """Return each ``family`` with its ``members`` count and the ``smallest`` node size that passes ``_is_ample``.

        The family's ``weight``, and that of its heaviest (``main``) group, count only nodes that pass ``_is_open``.
        ``tile_weight`` makes its share of tasks roughly proportional to its share of the total weight to verify.
        """
        min_size = F.min(when(self._is_ample(), col("size"))).alias("smallest")
        weight = when(self._is_open(), col("size") + _PER_SET_OVERHEAD).otherwise(0)
        groups = (
            nodes.join(scratch.store(nodes.groupBy("family").agg(min_size)), "family")
            .groupBy("family", "smallest", "group")
            .agg(F.count("*").alias("members"), F.sum(weight).alias("weight"))
        )
        totals = [F.sum(name).alias(name) for name in ("members", "weight")]
        main_group = F.max(struct("weight", "group")).alias("main")
        families = scratch.store(
            groups.groupBy("family", "smallest").agg(*totals, main_group)
        )
        weight_to_verify = (
            families.filter("weight > main.weight").agg(F.sum("weight")).first()[0] or 0
        )
        task_weight = weight_to_verify / int(
            scratch.spark.conf.get("spark.sql.shuffle.partitions")
        )
        # A family with n tiles has about n * n / 2 tile pairs.
        tile_weight = greatest(
            ceil(sqrt(col("weight") * task_weight / 2)), lit(SHINGLES_PER_SMALLEST_TILE)
        )
        return families.withColumn(
            "tile_weight", least(tile_weight, lit(SHINGLES_PER_TILE))
        )

    def _links_within_families(self, nodes: DataFrame) -> DataFrame:
        """Hash-partition each family into tiles and verify each tile pair, unless both hold only its main group."""
        main_tiles = floor(col("main.weight") / col("tile_weight"))
        mixed_tiles = ceil(col("weight") / col("tile_weight")) - main_tiles
        in_main_tile = (col("group") == col("main.group")) & (main_tiles > 0)
        node_hash = xxhash64("node")
        tile = when(in_main_tile, mixed_tiles + pmod(node_hash, main_tiles)).otherwise(
            pmod(node_hash, mixed_tiles)
        )
        partner_tiles = sequence(
            lit(0), mixed_tiles + when(in_main_tile, 0).otherwise(main_tiles) - 1
        )
        threshold = self.threshold
        return (
            nodes.withColumn("tile", tile)
            .select(
                "family",
                "group",
                "outward",
                "shingles",
                "tile",
                F.explode(partner_tiles).alias("partner"),
            )
            .withColumns(
                {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
            )
            .groupBy("family", "low", "high")
            .applyInArrow(
                lambda members: _verify_tiles(members, threshold), "a bigint, b bigint"
            )
        )

    def _links_between_families(self, nodes: DataFrame, scratch: Scratch) -> DataFrame:
        """Verify each node against equal-sized or smaller members of its ``_candidate_families`` with a salted join."""
        num_buckets = ceil(col("members") / MEMBERS_PER_LOT)
        targets = nodes.filter(self._is_ample()).withColumn(
            "lot", pmod(xxhash64("node"), num_buckets)
        )
        targets = targets.selectExpr(
            "family",
            "lot",
            "group AS b",
            "outward AS reach",
            "shingles AS other_shingles",
        )
        size = col("size")
        other_size = F.size("other_shingles")
        can_match = (other_size <= size) & self._enough(
            least("outward", "reach"), size + other_size
        )
        return (
            self._candidate_families(nodes, scratch)
            .join(
                nodes.selectExpr("node", "group AS a", "size", "outward", "shingles"),
                "node",
            )
            .withColumn("lot", F.explode(sequence(lit(0), num_buckets - 1)))
            .join(targets, ["family", "lot"])
            .filter(can_match & self._similar())
            .select("a", "b")
            .distinct()
        )

    def _outward_nodes(self, grouped: DataFrame, scratch: Scratch) -> DataFrame:
        """Return the nodes with enough cross-group (``outward``) shingles to match a node in another group."""
        shingles = grouped.select(
            "node", "group", F.explode("shingles").alias("shingle")
        )
        cross_group = scratch.store(
            shingles.groupBy("shingle")
            .agg(_has_multiple_labels("group"))
            .filter("crosses")
        )
        counts = (
            shingles.join(cross_group, "shingle", "left_semi")
            .groupBy("node")
            .agg(F.count("*").alias("outward"))
        )
        nodes = grouped.select("node", "group", "family", "size", "shingles").join(
            counts, "node"
        )
        return nodes.filter(self._enough(col("outward"), col("size") + col("outward")))

    def _candidate_families(self, nodes: DataFrame, scratch: Scratch) -> DataFrame:
        """Pair each ``node`` with every other ``family`` that matches enough probes, and its ``members`` count."""
        scheme = PartEnum(self.threshold)
        sets = nodes.select(
            "node",
            "family",
            "members",
            "size",
            self._is_ample().alias("is_ample"),
            "shingles",
        )
        signatures = _join_signatures(sets, scheme).filter("is_ample OR in_own_band")
        counts = signatures.groupBy("signature").agg(
            _has_multiple_labels("family"), count_if("is_ample").alias("count")
        )
        counts = scratch.store(counts.filter("crosses AND count > 0").drop("crosses"))
        cross_family = scratch.store(signatures.join(counts, "signature"))
        probes = scratch.store(
            _select_rarest_probes(cross_family.filter("in_own_band"), scheme.parts)
        )
        postings = cross_family.filter("is_ample").groupBy(
            "signature", "family", "members"
        )
        return scratch.store(
            probes.join(
                scratch.store(postings.agg(F.min("size").alias("smallest"))),
                "signature",
            )
            .filter("own_family != family AND smallest <= size")
            .groupBy("node", "needed", "family", "members")
            .agg(count_distinct("probe").alias("met"))
            .filter("met >= needed")
            .select("node", "family", "members")
        )

    def _enough(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets with this overlap meet the threshold, using integer arithmetic."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap.cast("long") * (denominator + numerator)
            >= total_size.cast("long") * numerator
        )

    def _is_ample(self) -> Column:
        """Check whether a node has enough cross-group shingles to match a set of its own size.

        This always holds for the smaller node of a matching pair.
        """
        return self._enough(col("outward"), 2 * col("size"))

    def _is_open(self) -> Column:
        """Check whether a node could match another group in its family, given a minimum set size of ``smallest``."""
        return self._enough(col("outward"), col("size") + col("smallest"))

    def _similar(self) -> Column:
        overlap = F.size(array_intersect("shingles", "other_shingles"))
        return self._enough(overlap, F.size("shingles") + F.size("other_shingles"))


def _has_multiple_labels(label: str) -> Column:
    return (F.min(label) != F.max(label)).alias("crosses")


def _build_set_profiles(
    blocks: Blocks, shingle_words: int, threshold: Fraction, key: str
) -> DataFrame:
    """Return each ``block``, ``row`` and ``key`` with its set ``size`` and count of possibly ``shared`` shingles.

    ``digest`` and ``shingles`` are null unless enough shingles are shared for a match to be possible.
    """
    num_shards = blocks.count

    def profile_texts(texts: pa.ChunkedArray, block_estimates: pa.Table) -> pa.Array:
        sets = shingle_sets(texts, shingle_words)
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        shared_counts = np.diff(
            offsets(may_repeat(np.concatenate(sets), block_estimates, num_shards))[
                offsets(sizes)
            ]
        )
        matchable = (sizes > 0) & (
            shared_counts * threshold.denominator >= sizes * threshold.numerator
        )
        candidate_sets = [
            shingles.view(np.int64) if keep else None
            for shingles, keep in zip(sets, matchable)
        ]
        digests = [
            None if shingles is None else xxhash.xxh3_128_digest(shingles)
            for shingles in candidate_sets
        ]
        fields = [
            sizes,
            shared_counts,
            pa.array(digests, pa.binary()),
            pa.array(candidate_sets, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(
            fields, ["size", "shared", "digest", "shingles"]
        )

    estimates = estimate_repeats(
        blocks, lambda texts: np.concatenate(shingle_sets(texts, shingle_words))
    )
    data_type = (
        "struct<size: bigint, shared: bigint, digest: binary, shingles: array<bigint>>"
    )
    profiles = blocks.annotate(estimates, profile_texts, data_type)
    return profiles.select(
        "block", "row", blocks.original(key).alias("key"), "result.*"
    )


def _candidate_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode ``shingles`` into the smallest few short signatures per band, which near misses also share."""
    scheme = PartEnum(threshold, parts=3, partitions_per_difference=Fraction(1))
    count = CANDIDATE_SIGNATURES

    def select_smallest_signatures(shingles: np.ndarray) -> list[np.ndarray]:
        return [
            np.concatenate(
                [
                    np.sort(values[filled])[:count]
                    for _, values, filled in scheme.signatures(shingles)
                ]
            )
        ]

    return _explode_sets(sets, select_smallest_signatures, "signature bigint")


def _join_signatures(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Explode ``shingles`` into every ``signature``, with its ``partition`` and the set's ``assured`` probe count."""

    def build_signature_columns(shingles: np.ndarray) -> list[np.ndarray]:
        own_band, next_band = scheme.signatures(shingles)
        values = np.concatenate([own_band.values, next_band.values]).ravel()
        partitions = np.arange(len(values)) // scheme.parts
        assured_probes = np.full(len(values), scheme.assured_probes(len(shingles)))
        return [values, partitions, partitions < len(own_band.values), assured_probes]

    return _explode_sets(
        sets,
        build_signature_columns,
        "signature bigint, partition bigint, in_own_band boolean, assured bigint",
    )


def _explode_sets(
    sets: DataFrame, to_columns: Callable[[np.ndarray], list[np.ndarray]], fields: str
) -> DataFrame:
    """Replace each row's ``shingles`` with the rows generated by ``to_columns``, whose DDL schema is ``fields``."""
    schema = StructType([*sets.drop("shingles").schema, *StructType.fromDDL(fields)])

    def explode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                np.cumsum(pc.list_value_length(batch["shingles"]).to_numpy()) >> 17
            )
            for start, end in pairwise(
                offsets(np.unique(chunk_ids, return_counts=True)[1])
            ):
                results = [
                    to_columns(row.values.to_numpy().view(np.uint64))
                    for row in batch["shingles"][start:end]
                ]
                indices = np.repeat(
                    np.arange(start, end), [len(columns[0]) for columns in results]
                )
                arrays = (
                    arr.view(np.int64) if arr.dtype == np.uint64 else arr
                    for arr in map(np.hstack, zip(*results))
                )
                yield pa.record_batch(
                    [*batch.drop_columns("shingles").take(indices).columns, *arrays],
                    schema.names,
                )

    return sets.mapInArrow(explode, schema)


def _select_rarest_probes(cross_family: DataFrame, parts: int) -> DataFrame:
    """Select just enough probes per node to guarantee ``needed`` hits for any matching set.

    Returns one row per ``signature`` of each ``probe``. A partition's rarest signature forms one probe and
    its other signatures form a second. Signatures confined to one family count as the rarest and have no
    input row, so every probe to prune is in ``cross_family``.
    """
    partition_window = Window.partitionBy("node", "partition")
    rarity = struct("count", "signature")
    is_rarest = (F.count("*").over(partition_window) == parts) & (
        rarity == F.min(rarity).over(partition_window)
    )
    node_window = Window.partitionBy("node")
    probe_columns = {
        "probe": row_number().over(
            node_window.orderBy(desc("count"), "partition", "is_rarest")
        ),
        "probes": F.count("*").over(node_window),
        "needed": least(
            floor(col("size") / SHINGLES_PER_PROBE_MATCH) + 1,
            lit(MAX_PROBE_MATCHES),
            "assured",
        ),
    }
    return (
        cross_family.repartition("node")
        .withColumn("is_rarest", is_rarest)
        .groupBy("node", "family", "size", "assured", "partition", "is_rarest")
        .agg(
            F.sum("count").alias("count"), collect_list("signature").alias("signatures")
        )
        .withColumns(probe_columns)
        .filter("probes >= assured AND probe > assured - needed")
        .selectExpr(
            "node",
            "family AS own_family",
            "size",
            "needed",
            "probe",
            "explode(signatures) AS signature",
        )
    )


def _elect_leaders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each node ``a`` with its leader ``b``: the batch's highest-``typicality`` node with the same signature."""
    for batch in batches:
        sorted_batch = batch.sort_by(
            [("signature", "ascending"), ("typicality", "descending")]
        )
        _, starts, counts = np.unique(
            sorted_batch["signature"].to_numpy(), return_index=True, return_counts=True
        )
        nodes = sorted_batch["node"].to_numpy()
        leaders = np.repeat(nodes[starts], counts)
        yield pa.record_batch({"a": nodes, "b": leaders}).filter(nodes != leaders)


def _verify_tiles(members: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the edges ``a``, ``b`` of a spanning forest over the matching groups in one or two tiles."""
    sets = members["shingles"].combine_chunks()
    sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
    outward = members["outward"].to_numpy()
    bits = bit_sets(sets)
    tiles, partner_tiles, groups = (
        members[name].to_numpy().copy() for name in ("tile", "partner", "group")
    )
    numerator, denominator = threshold.as_integer_ratio()
    endpoints = []
    for i in np.flatnonzero(tiles <= partner_tiles):
        min_overlap = -(-(sizes + sizes[i]) * numerator // (denominator + numerator))
        can_match = (
            (tiles == partner_tiles[i])
            & (groups != groups[i])
            & (np.minimum(outward, outward[i]) >= min_overlap)
        )
        candidates = np.flatnonzero(can_match)
        overlaps = np.bitwise_count(bits[candidates] & bits[i]).sum(axis=1)
        for group in np.unique(groups[candidates[overlaps >= min_overlap[candidates]]]):
            endpoints += [groups[i], group]
            groups[groups == group] = groups[i]
    return pa.table(
        {
            "a": pa.array(endpoints[::2], pa.int64()),
            "b": pa.array(endpoints[1::2], pa.int64()),
        }
    )


def bit_sets(sets: pa.ListArray) -> np.ndarray:
    """Encode each set as a bitset row, with one bit per shingle that occurs in at least two sets."""
    codes = sets.flatten().dictionary_encode().indices.to_numpy()
    is_repeated = np.bincount(codes) > 1
    mask = is_repeated[codes]
    rows = pc.list_parent_indices(sets).to_numpy()[mask]
    positions = np.cumsum(is_repeated, dtype=np.uint64)[codes[mask]]
    bits = np.zeros((len(sets), is_repeated.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (rows, positions // 64), np.uint64(1) << positions % 64)
    return bits
