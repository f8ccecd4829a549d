"""Detect and remove benchmark passages in training documents.

Documents are scanned with a suffix automaton built from the benchmark items, so the corpus is not shuffled.
Every scan task loads the automaton, so the items are split into size-bounded shards with one automaton each.
The automata are built in parallel and stored under ``spark.checkpoint.dir``. A benchmark with multiple
shards takes one pass over the corpus per shard, plus one join to merge the matches.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    flatten,
    length,
    lit,
    sha2,
    struct,
    unhex,
)

from tablecraft.llm.scratch import Scratch
from tablecraft.llm.suffix_automaton import SuffixAutomaton, normalized_words
from tablecraft.llm.tables import unique_column_name, with_edited_text
from tablecraft.llm.words import (
    merge_spans,
    batch_by_bytes,
    text_array,
    iter_utf8_bytes,
)
from tablecraft.operators.joins import lookup_join
from tablecraft.operators.ordering import with_running_totals
from tablecraft.sources.files import child_names
from tablecraft.sources.workspace import create_scratch_dir

WINDOW_WORDS = 10
# An automaton is about 12 times the size of the items it indexes.
ITEM_BYTES_PER_PASS = 4 << 20

_CHUNK_BYTES = 1 << 18
_MATCH_FIELDS = (
    "longest_match: bigint, spans: array<array<bigint>>, items: array<string>"
)
_OVERLAP_SCHEMA = (
    f"struct<n_words: bigint, n_hit: bigint, {_MATCH_FIELDS}, kept_text: string>"
)


class _BenchmarkShard(NamedTuple):
    """A suffix automaton over a subset of benchmark items, with their IDs in the automaton's order."""

    automaton: SuffixAutomaton
    item_ids: list[str | None]


def with_overlap(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    output_col: str = "overlap",
    item_bytes_per_pass: int = ITEM_BYTES_PER_PASS,
) -> DataFrame:
    """Add a struct ``output_col`` describing where each document's ``text`` overlaps the ``text`` of benchmark items.

    Words are runs of letters and digits. All non-ASCII characters count as letters, and A-Z are
    lowercased. A window is an n-gram of ``window`` words from an item, or the whole item if it is shorter.

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a matched window
    - ``longest_match``: the most consecutive words shared with one item, up to the end of a window
    - ``spans``: the matched word ranges, as sorted [start, end) pairs
    - ``items``: the distinct ``item_id`` values of the matched windows, as sorted strings
    - ``kept_text``: the text with the spans removed, or null if there are no spans

    Null text has no words in either input. Items with a null ID produce matches but are not listed, and
    items sharing an ID count as one. Duplicate documents get identical results. Other columns pass
    through, but an existing ``output_col`` is replaced. An empty benchmark matches nothing.
    Texts are scanned in full regardless of length, and an empty corpus produces no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    null_matches = lit(None).cast(f"struct<{_MATCH_FIELDS}>")
    digest = unhex(sha2("text", 256))
    *prior_loaders, final_loader = _build_and_store_shards(
        benchmark_df, window, item_bytes_per_pass
    )
    prior_match_dfs = []
    for loader in prior_loaders:
        overlap_df = docs_df.select(
            digest.alias("digest"),
            _compute_shard_overlap(loader, null_matches).alias("found"),
        )
        hits_df = overlap_df.filter("found.n_hit > 0").select(
            "digest", "found.longest_match", "found.spans", "found.items"
        )
        prior_match_dfs.append(
            Scratch.lasting(docs_df.sparkSession).store(hits_df.distinct())
        )
    if not prior_match_dfs:
        return docs_df.withColumn(
            output_col, _compute_shard_overlap(final_loader, null_matches)
        )

    join_key = unique_column_name(docs_df, "digest")
    prior_matches_col = unique_column_name(docs_df, "earlier")
    array_aggs = (
        flatten(collect_list(name)).alias(name) for name in ("spans", "items")
    )
    prior_matches = reduce(DataFrame.union, prior_match_dfs).groupBy(
        col("digest").alias(join_key)
    )
    prior_matches = prior_matches.agg(
        struct(F.max("longest_match").alias("longest_match"), *array_aggs).alias(
            prior_matches_col
        )
    )
    joined_df = lookup_join(
        docs_df.withColumn(join_key, digest), prior_matches, join_key
    )
    return joined_df.withColumn(
        output_col, _compute_shard_overlap(final_loader, col(prior_matches_col))
    ).drop(join_key, prior_matches_col)


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    max_coverage: float = 0.5,
    item_bytes_per_pass: int = ITEM_BYTES_PER_PASS,
) -> DataFrame:
    """Remove the spans found by ``with_overlap`` from each document, keeping the same columns.

    A document is dropped if the fraction of words covered exceeds ``max_coverage``, so 0 drops every
    contaminated document. A document with no spans is returned unchanged, even if its text is null or empty.
    """
    overlap_col = unique_column_name(docs_df, "overlap")
    overlap = col(overlap_col)
    overlap_df = with_overlap(
        docs_df, benchmark_df, window, overlap_col, item_bytes_per_pass
    )
    return with_edited_text(
        overlap_df.filter(overlap.n_hit <= overlap.n_words * max_coverage),
        overlap.kept_text,
    ).drop(overlap_col)


def _assign_shards(benchmark_df: DataFrame, size: int) -> DataFrame:
    """Assign each item a shard ID in ``share``. Each shard is under ``size`` bytes, excluding its last item."""
    items_df = benchmark_df.filter("text != ''").select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    item_count, total_bytes = items_df.agg(F.count("*"), F.sum(length("text"))).first()
    if not item_count or total_bytes <= size:
        return items_df.withColumn("share", lit(0).cast("long"))
    sized_df = items_df.distinct().withColumns(
        {"digest": sha2("text", 256), "size": length("text")}
    )
    cumulative_df = with_running_totals(sized_df, ["digest", "item_id"], ["size"])
    sharded_df = cumulative_df.selectExpr(
        "item_id", "text", f"(size_through - size) DIV {max(size, 1)} AS share"
    )
    # Building an automaton is slow relative to its input size, so Spark must not coalesce partitions by size.
    return sharded_df.repartition(
        min(item_count, total_bytes // max(size, 1) + 1), "share"
    )


def _build_and_store_shards(
    benchmark_df: DataFrame, window: int, size: int
) -> list[Callable[[], _BenchmarkShard]]:
    """Build and store the automata on executors. Return a loader per shard (at least one) for tasks to call."""

    def build_shard(items: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton(items["text"].to_pylist(), window)
        serialized = cloudpickle.dumps(
            _BenchmarkShard(automaton, items["item_id"].to_pylist())
        )
        offsets = range(0, len(serialized), _CHUNK_BYTES)
        chunks = [serialized[offset : offset + _CHUNK_BYTES] for offset in offsets]
        return pa.table(
            {
                "share": pa.repeat(items["share"][0], len(chunks)),
                "start": list(offsets),
                "piece": chunks,
            }
        )

    spark = benchmark_df.sparkSession
    output_dir = create_scratch_dir(spark, "automata")
    chunk_schema = "start bigint, piece binary"
    automata_df = (
        _assign_shards(benchmark_df, size)
        .groupBy("share")
        .applyInArrow(build_shard, f"share bigint, {chunk_schema}")
    )
    automata_df.write.partitionBy("share").parquet(output_dir, compression="zstd")
    partition_names = (
        name for name in child_names(spark, output_dir) if name.startswith("share=")
    )
    loaders = [
        _make_shard_loader(
            spark.read.schema(chunk_schema).parquet(f"{output_dir}/{name}")
        )
        for name in partition_names
    ]
    return loaders or [lambda: _BenchmarkShard(SuffixAutomaton([], window), [])]


def _make_shard_loader(chunks_df: DataFrame) -> Callable[[], _BenchmarkShard]:
    """Return a loader that reads the shard directly from storage, or from a broadcast if only Spark can open it."""
    files = chunks_df.inputFiles()
    if _opens_without_spark(files[0]):
        return partial(_read_shard, files)
    broadcast_chunks = chunks_df.sparkSession.sparkContext.broadcast(
        chunks_df.toArrow()
    )
    return lambda: _deserialize_shard(broadcast_chunks.value)


def _opens_without_spark(uri: str) -> bool:
    try:
        filesystem, path = fs.FileSystem.from_uri(uri)
        return filesystem.get_file_info(path).is_file
    except (OSError, pa.ArrowException):
        return False


def _read_shard(files: list[str]) -> _BenchmarkShard:
    tables = []
    for filesystem, path in map(fs.FileSystem.from_uri, files):
        with filesystem.open_input_file(path) as stream:
            tables.append(pq.ParquetFile(stream).read(use_threads=False))
    return _deserialize_shard(pa.concat_tables(tables))


def _deserialize_shard(chunks: pa.Table) -> _BenchmarkShard:
    return cloudpickle.loads(b"".join(chunks.sort_by("start")["piece"].to_pylist()))


def _compute_shard_overlap(
    load_shard: Callable[[], _BenchmarkShard], prior_matches: Column
) -> Column:
    """Compute the overlap of ``text`` with one shard and merge it with ``prior_matches`` from earlier passes."""
    shard = None

    def scan_batch(
        texts: list[bytes], prior_results: Iterator[dict | None]
    ) -> Iterator[tuple]:
        nonlocal shard
        automaton, item_ids = shard = shard or load_shard()
        words = normalized_words(texts)
        word_to_doc = np.repeat(np.arange(len(texts)), words.counts)
        grouped_matches = groupby(
            automaton.matches(words), lambda match: word_to_doc[match.start]
        )
        matches_by_doc = {
            doc_index: np.array(list(matches)) for doc_index, matches in grouped_matches
        }
        for doc_index, (n_words, prior_result) in enumerate(
            zip(words.counts.tolist(), prior_results)
        ):
            longest_match, spans, matched_ids = (
                prior_result.values() if prior_result else (0, [], [])
            )
            if doc_index in matches_by_doc:
                _, _, windows, lengths = matches_by_doc[doc_index].T
                longest_match = max(longest_match, lengths.max())
                spans += (
                    matches_by_doc[doc_index][:, :2] - words.first[doc_index]
                ).tolist()
                matched_ids += {
                    item_ids[item_index]
                    for hit in np.unique(windows)
                    for item_index in automaton.items_of(hit)
                }
            if not spans:
                yield n_words, 0, 0, [], [], None
                continue
            starts, ends = merge_spans(*np.array(spans).T)
            spans, matched_ids = np.column_stack([starts, ends]).tolist(), sorted(
                set(matched_ids) - {None}
            )
            yield n_words, (
                ends - starts
            ).sum(), longest_match, spans, matched_ids, words.without(
                doc_index, starts, ends
            )

    @arrow_udf(_OVERLAP_SCHEMA)
    def benchmark_overlap(texts: pa.Array, prior_match_array: pa.Array) -> pa.Array:
        prior_results = iter(prior_match_array.to_pylist())
        *counts, spans, matched_ids, cleaned_texts = zip(
            *(
                row
                for batch in batch_by_bytes(iter_utf8_bytes(texts))
                for row in scan_batch(batch, prior_results)
            )
        )
        list_arrays = [
            pa.array(spans, pa.list_(pa.list_(pa.int64()))),
            pa.array(matched_ids, pa.list_(pa.string())),
        ]
        fields = [
            *(pa.array(count, pa.int64()) for count in counts),
            *list_arrays,
            text_array(cleaned_texts),
        ]
        return pa.StructArray.from_arrays(
            fields, ["n_words", "n_hit", "longest_match", "spans", "items", "kept_text"]
        )

    # Mark the UDF nondeterministic so it runs once even when both a filter and a projection use its result.
    return benchmark_overlap.asNondeterministic()("text", prior_matches)
