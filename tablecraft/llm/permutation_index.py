"""Approximate search for the largest inner products, with a permutation index (Amato and Savino, 2008).

A vector is represented by its nearest pivots, in order, and posted with those positions in each pivot's
inverted file. Vectors that see the pivots in a similar order are close, so a query ranks the rows by
Spearman's footrule distance between the orders, and scores only the closest share of them exactly.

Across the cluster, each row is filed under the nearest of some coarse pivots, and a query visits only
the files of its own nearest ones. A file is cut into shards of bounded size by a hash of the id, so no
cluster of equal vectors can overload a task. Rows get one more component, which makes all equally long,
so that angles rank inner products (Bachrach et al., 2014).
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    expr,
    forall,
    get,
    hypot,
    inline,
    isnotnull,
    lit,
    percentile,
    pmod,
    row_number,
    xxhash64,
)

from tablecraft.functions.columns import column, nested_literal
from tablecraft.llm.scratch import Scratch
from tablecraft.llm.tables import sample_by_hash
from tablecraft.llm.words import offsets, concat_ranges
from tablecraft.operators.joins import Lookup

ROWS_PER_SHARD = 8192
ROWS_PER_FILE = 2048
# Each wave of a search reaches this many times as far down a query's files as the one before.
PROBE_GROWTH_FACTOR = 6
# Vectors of each length have an index of their own.
MAX_DISTINCT_DIMENSIONS = 100
_BYTES_PER_SHARD = 8 << 20
# The coarse pivots travel with the tasks. Beyond this size, files grow instead of multiplying.
_COARSE_PIVOT_BYTES = 64 << 20
_SHARD_SCHEMA = "shard bigint, ids binary, vectors binary, file_bounds binary, posted_rows binary, posted_positions binary"
_SEARCH_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double, share_closer double, files_closer bigint"


def select_valid_vectors(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``id`` and double-precision ``vector`` of the rows that can be searched.

    A row takes no part if its id is null, or its vector is null, all zero, or holds a null or
    non-finite component. Of rows with the same id, that with the smallest vector stands for all.
    """
    typed = rows.select(
        column(key).cast("long").alias("id"),
        column(vector).cast("array<double>").alias("vector"),
    )
    is_finite = forall(
        "vector", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    usable = typed.filter(
        isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    )
    return usable.groupBy("id").agg(F.min("vector").alias("vector"))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int, recall: float = 0.97
) -> DataFrame:
    """``PermutationIndex.search`` for those of some ``usable_vectors`` that are queries, at a measured ``recall``.

    Vectors of different lengths have no inner product, so each query is searched among all vectors of its
    own length. More than ``MAX_LENGTHS`` lengths are an error, and no rows give no rows.
    """
    vectors = Scratch.lasting(vectors.sparkSession).store(vectors)
    lengths = (
        vectors.filter(is_query)
        .select(F.size("vector"))
        .distinct()
        .take(MAX_DISTINCT_DIMENSIONS + 1)
    )
    if len(lengths) > MAX_DISTINCT_DIMENSIONS:
        raise ValueError(
            f"the vectors have more than {MAX_DISTINCT_DIMENSIONS} different lengths"
        )

    def search(length: int) -> DataFrame:
        index = PermutationIndex.build(vectors.filter(F.size("vector") == length))
        queries = index.vectors.filter(is_query)
        return index.search(queries, k, index.calibrate(queries, k, recall))

    return reduce(DataFrame.union, (search(length) for (length,) in lengths or [(0,)]))


class SearchBudget(NamedTuple):
    """A query visits this many ``files``, and scores this ``share`` of their rows exactly."""

    files: int
    share: float


EXHAUSTIVE = SearchBudget(files=2**31, share=1.0)


@dataclass(frozen=True)
class Pivots:
    """Unit vectors, of which each row remembers the ``depth`` nearest. No row is longer than ``radius``."""

    directions: np.ndarray
    depth: int
    radius: float

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        """For each indexed vector the numbers of its nearest pivots, nearest first."""
        return self._nearest(_augment_to_unit_sphere(vectors, self.radius))

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        """The same for queries, whose length does not matter."""
        return self._nearest(
            np.pad(
                vectors / np.abs(vectors).max(axis=1, keepdims=True), [(0, 0), (0, 1)]
            )
        )

    def _nearest(self, points: np.ndarray) -> np.ndarray:
        orders = []
        for part in np.array_split(
            points, 1 + (len(points) * len(self.directions) >> 20)
        ):
            remoteness = -(part @ self.directions.T)
            chosen = np.argpartition(remoteness, self.depth - 1, axis=1)[
                :, : self.depth
            ]
            orders.append(
                np.take_along_axis(
                    chosen, np.take_along_axis(remoteness, chosen, 1).argsort(axis=1), 1
                )
            )
        return np.concatenate(orders)


@dataclass(frozen=True)
class Shard:
    """Some rows, ordered by id, and for each pivot the rows that have it with its position in their order."""

    ids: np.ndarray
    vectors: np.ndarray
    file_bounds: np.ndarray
    posted_rows: np.ndarray
    posted_positions: np.ndarray

    @classmethod
    def build(cls, rows: pa.Table, pivots: Pivots) -> "Shard":
        """Index a table of ``id`` and ``vector``."""
        rows = rows.sort_by("id")
        vectors = _to_matrix(rows["vector"])
        posted = pivots.of_rows(vectors).ravel()
        posted_rows, positions = np.divmod(
            np.argsort(posted, kind="stable"), pivots.depth
        )
        bounds = offsets(np.bincount(posted, minlength=len(pivots.directions)))
        return cls(
            rows["id"].to_numpy(),
            vectors,
            bounds,
            posted_rows.astype(np.int32),
            positions.astype(np.int16),
        )

    @classmethod
    def from_row(cls, row: dict) -> "Shard":
        """Read the cells that ``to_row`` made."""
        ids = np.frombuffer(row["ids"], np.int64)
        return cls(
            ids,
            np.frombuffer(row["vectors"]).reshape(len(ids), -1),
            np.frombuffer(row["file_bounds"], np.int64),
            np.frombuffer(row["posted_rows"], np.int32),
            np.frombuffer(row["posted_positions"], np.int16),
        )

    def to_row(self) -> dict[str, bytes]:
        """Each array as a binary cell."""
        return {name: values.tobytes() for name, values in vars(self).items()}

    @cached_property
    def _inverted_files(self) -> list[tuple[bytes, bytes]]:
        """Each pivot's rows and positions as bytes, which join far faster than arrays can be gathered."""
        return [
            (
                self.posted_rows[start:end].tobytes(),
                self.posted_positions[start:end].tobytes(),
            )
            for start, end in pairwise(self.file_bounds.tolist())
        ]

    @cached_property
    def _largest_component(self) -> float:
        return np.abs(self.vectors).max()

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Each row's footrule distance from an order of pivots; a pivot that an order lacks comes just after it.

        Only the inverted files of these pivots are read. Orders without a common pivot are furthest
        apart, and every common one takes off twice the room below the later of its two positions.
        """
        depth = len(order)
        lengths = self.file_bounds[order + 1] - self.file_bounds[order]
        rows, positions = map(
            b"".join, zip(*map(self._inverted_files.__getitem__, order.tolist()))
        )
        later = np.maximum(
            np.frombuffer(positions, np.int16),
            np.arange(depth, dtype=np.int16).repeat(lengths),
        )
        room = np.bincount(np.frombuffer(rows, np.int32), depth - later, len(self.ids))
        return depth * (depth + 1) - 2 * room.astype(np.int32)

    def search(
        self,
        query_id: int,
        vector: np.ndarray,
        order: np.ndarray,
        k: int,
        share: float,
        floor: float,
    ) -> tuple:
        """The ids and scores of the ``k`` best that reach ``floor`` among the closest ``share`` of the rows.

        Footrule ties are all scored. With the rows comes the share of rows that the footrule puts before each.
        """
        distances = self.footrule(order)
        last = min(max(int(share * len(self.ids) + 0.5), k), len(self.ids) - 1)
        candidates = np.flatnonzero(
            (distances <= np.partition(distances, last)[last]) & (self.ids != query_id)
        )
        contenders = self._contenders(candidates, vector, k, floor)
        # Unlike a matrix product, this gives equal vectors exactly equal scores wherever they stand.
        scores = (self.vectors[contenders] * vector).sum(axis=1)
        best = (-scores).argsort(kind="stable")[:k]
        best = best[~(scores[best] < floor)]
        closer = (distances[candidates] < distances[contenders[best], None]).sum(axis=1)
        return self.ids[contenders[best]], scores[best], closer / len(self.ids)

    def _contenders(
        self, rows: np.ndarray, vector: np.ndarray, k: int, floor: float
    ) -> np.ndarray:
        """The rows that a quick matrix product cannot rule out, allowing for all its rounding."""
        rough = self.vectors.take(rows, axis=0) @ vector
        if len(rows) > k and floor == -math.inf:
            floor = np.partition(rough, -k)[-k]
        slack = (
            4 * len(vector) * math.ulp(self._largest_component * np.abs(vector).sum())
        )
        return rows[~(rough < floor - slack)]


@dataclass(frozen=True)
class PermutationIndex:
    """The indexed ``vectors``, as ``id`` and ``vector``, and their stored ``shards``.

    The file of each ``coarse`` pivot has so many rows, and the shards from its ``first_shards`` to the next one's.
    """

    vectors: DataFrame
    shards: DataFrame
    pivots: Pivots
    coarse: Pivots
    file_rows: np.ndarray
    first_shards: np.ndarray
    rows_per_shard: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivot_count: int = 1024,
        depth: int = 64,
        rows_per_shard: int = ROWS_PER_SHARD,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> "PermutationIndex":
        """Index every one of some ``usable_vectors`` of one length, which are read several times.

        Rows drawn by hash are the pivots: ``pivot_count`` of them, and a coarse one for every ``rows_per_file``.
        """
        norm = aggregate("vector", lit(0.0), lambda so_far, value: hypot(so_far, value))
        size = F.size("vector")
        count, radius, dimensions, longest = vectors.agg(
            F.count("*"), F.max(norm), F.min(size), F.max(size)
        ).first()
        if dimensions != longest:
            raise ValueError(
                f"the vectors have from {dimensions} to {longest} components; see nearest_neighbours"
            )
        radius = min(radius or 1.0, sys.float_info.max)
        dimensions = dimensions or 1
        files = max(
            min(count // rows_per_file, _COARSE_PIVOT_BYTES // (8 * dimensions)), 1
        )
        drawn = sample_by_hash(vectors, count, max(pivot_count, files), "id").toArrow()[
            "vector"
        ]
        drawn = _augment_to_unit_sphere(
            _to_matrix(drawn) if count else np.ones((1, 1)), radius
        )
        directions = np.unique(drawn[:pivot_count], axis=0)
        pivots = Pivots(directions, min(depth, len(directions)), radius)
        coarse = Pivots(np.unique(drawn[:files], axis=0), 1, radius)

        @arrow_udf("bigint")
        def file_of(own: pa.Array) -> pa.Array:
            return pa.array(coarse.of_rows(_to_matrix(own))[:, 0])

        def index(key: tuple, rows: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(
                [{"shard": key[0].as_py(), **Shard.build(rows, pivots).to_row()}]
            )

        filed = vectors.withColumn("file", file_of("vector").cast("int"))
        counts = dict(filed.groupBy("file").count().collect())
        file_rows = np.array(
            [counts.get(file, 0) for file in range(len(coarse.directions))]
        )
        rows_per_shard = min(
            rows_per_shard, math.ceil(_BYTES_PER_SHARD / (8 * dimensions))
        )
        first_shards = offsets(file_rows // rows_per_shard + 1)
        first, end = (
            get(
                nested_literal(first_shards.tolist(), "array<bigint>"),
                col("file") + step,
            )
            for step in (0, 1)
        )
        shards = (
            filed.withColumn("shard", first + _shard_id(end - first))
            .groupBy("shard")
            .applyInArrow(index, _SHARD_SCHEMA)
        )
        shards = Scratch.lasting(vectors.sparkSession).store(shards)
        return cls(
            vectors, shards, pivots, coarse, file_rows, first_shards, rows_per_shard
        )

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = 0.97, sample_size: int = 200
    ) -> SearchBudget:
        """The effort that ``search`` needs to reach this ``recall``.

        It is measured: ``sample_size`` of the queries, drawn by hash, are searched exhaustively to see how
        far down the files and the footrule ranking their true neighbours stand. Each may cause half the misses.
        """
        sample = sample_by_hash(
            queries, queries.count(), sample_size, "id", lit("calibration")
        )
        reaches = (
            percentile(name, (1 + recall) / 2)
            for name in ("files_closer", "share_closer")
        )
        visits = self.visits(sample.withColumn("floor", lit(-math.inf)), k, EXHAUSTIVE)
        files, share = (
            _top_k(self._probed(visits, k, EXHAUSTIVE.share), k).agg(*reaches).first()
        )
        return SearchBudget(math.ceil(files or 0) + 1, share or 0.0)

    def search(self, queries: DataFrame, k: int, effort: SearchBudget) -> DataFrame:
        """The ``k`` nearest found for each of some vectors of the index's length, other than the row with its id.

        Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact inner product. Ties
        go to the smaller id, and a query gets all rows if there are no more than ``k``.

        The files are visited in waves, nearest first. A shard reports only rows that reach the query's
        ``k``-th best score so far, so the reports grow with the number of waves and not of shards.
        """
        scratch = Scratch.lasting(queries.sparkSession)
        place = col("files_closer")
        asking = queries.withColumn("floor", lit(-math.inf))
        best = None
        start = 0
        end = 1
        while True:
            is_last = end >= min(effort.files, len(self.file_rows))
            wave = self.visits(asking, k, effort).filter(
                (place >= start) & ((place < end) | lit(is_last))
            )
            found = self._probed(wave, k, effort.share)
            best = _top_k(found if best is None else found.union(best.drop("rank")), k)
            if is_last:
                return best.select("query_id", "rank", "vec_id", "score")
            best = scratch.store(best)
            start = end
            end = end * PROBE_GROWTH_FACTOR
            floors = best.filter(col("rank") == k).selectExpr(
                "query_id AS id", "score AS floor"
            )
            asking = queries.join(floors, "id", "left").fillna(-math.inf, "floor")

    def visits(self, queries: DataFrame, k: int, effort: SearchBudget) -> DataFrame:
        """Each query once for every ``shard`` of its nearest files, and of further ones until they have ``k`` rows."""
        file_rows = self.file_rows
        first_shards = self.first_shards
        coarse = replace(
            self.coarse,
            depth=min(
                max(effort.files, k + 1 + np.sum(file_rows == 0)), len(file_rows)
            ),
        )

        @arrow_udf("array<struct<shard: bigint, files_closer: bigint>>")
        def route(vectors: pa.Array) -> pa.Array:
            orders = coarse.of_queries(_to_matrix(vectors))
            rows_before = np.cumsum(file_rows[orders], axis=1) - file_rows[orders]
            places = np.broadcast_to(np.arange(coarse.depth), orders.shape)
            lengths = np.diff(first_shards)[orders] * (
                (places < effort.files) | (rows_before <= k)
            )
            fields = [
                concat_ranges(first_shards[orders].ravel(), lengths.ravel()),
                np.repeat(places.ravel(), lengths.ravel()),
            ]
            stops = pa.StructArray.from_arrays(fields, ["shard", "files_closer"])
            return pa.ListArray.from_arrays(
                offsets(lengths.sum(axis=1)).astype(np.int32), stops
            )

        # So marked, the function is not run a second time for a filter on its result.
        routed = queries.withColumn("stops", route.asNondeterministic()("vector"))
        return routed.select(*queries.columns, inline("stops"))

    def _probed(self, visits: DataFrame, k: int, share: float) -> DataFrame:
        pivots = self.pivots
        names = [field.split()[0] for field in _SEARCH_RESULT_SCHEMA.split(",")]

        def probe(stored: pa.Table, asked: pa.Table) -> pa.Table:
            empty = [
                np.empty(0, kind)
                for kind in (np.int64, np.int64, float, float, np.int64)
            ]
            found = (
                row
                for cells in stored.to_pylist()
                for row in _probe(cells, asked, pivots, k, share)
            )
            return pa.table(list(map(np.concatenate, zip(empty, *found))), names)

        # A shard that many queries visit is copied, so that each copy answers a bounded batch of them.
        batches = ceil(F.count("*") / self.rows_per_shard).alias("batches")
        demand = Lookup.of(visits.groupBy("shard").agg(batches), "shard")
        asked = demand.attach(visits, "inner").withColumn(
            "batch", _shard_id(col("batches"))
        )
        shards = demand.attach(self.shards, "inner", even_keys=True)
        shards = shards.withColumn("batch", expr("explode(sequence(0L, batches - 1))"))
        sides = [
            side.drop("batches").groupBy("shard", "batch") for side in (shards, asked)
        ]
        return sides[0].cogroup(sides[1]).applyInArrow(probe, _SEARCH_RESULT_SCHEMA)


def _top_k(found: DataFrame, k: int) -> DataFrame:
    nearest_first = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return found.withColumn("rank", row_number().over(nearest_first)).filter(
        col("rank") <= k
    )


def _probe(
    cells: dict, queries: pa.Table, pivots: Pivots, k: int, share: float
) -> Iterator[tuple]:
    if not len(queries):
        return
    shard = Shard.from_row(cells)
    vectors = _to_matrix(queries["vector"])
    facts = (queries[name].to_numpy() for name in ("id", "floor", "files_closer"))
    for query_id, floor, files_closer, vector, order in zip(
        *facts, vectors, pivots.of_queries(vectors)
    ):
        ids, scores, closer = shard.search(query_id, vector, order, k, share, floor)
        yield np.full(len(ids), query_id), ids, scores, closer, np.full(
            len(ids), files_closer
        )


def _shard_id(count: Column) -> Column:
    return pmod(xxhash64("id", lit("shard")), count)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _augment_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )
