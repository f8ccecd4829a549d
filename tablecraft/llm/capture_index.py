"""Index of all captures in a directory of web archives, sorted by URL and timestamp.

Each archive produces one sorted run of index lines. The runs are range-partitioned by key, and each
partition is merged with a loser tree (Knuth, The Art of Computer Programming, 5.4.1). This is an
external merge: runs are stored in small blocks, a task holds one block per run in memory, and
multiple passes are used when there are more than ``fan_in`` runs.
"""

import json
import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    format_string,
    from_json,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    split,
)

from tablecraft.llm.scratch import Scratch
from tablecraft.llm.tables import sample_by_hash
from tablecraft.llm.warc import (
    RECORD_FIELDS,
    iter_archive_contents,
    read_captures,
    scan_archives,
)

FAN_IN = 1024
LINES_PER_BLOCK = 64
_SAMPLES_PER_PART = 16
_MAX_BOUNDARY_LENGTH = 1024

# ``after`` is the line preceding the block in its run (empty for the first block); ``before`` counts preceding lines.
_BLOCK_SCHEMA = (
    "part bigint, run bigint, after string, before bigint, lines array<string>"
)
_URL_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*)://(?:[^/?@]*@)?(?P<host>[^/?]*?)(?::(?P<port>\d*))?(?P<path>/[^?]*)?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


def build_capture_index(
    spark: SparkSession, input_dir: str, fan_in: int = FAN_IN
) -> DataFrame:
    """Return one row per response or revisit record, with ``part`` and ``position`` defining a global order.

    The order is by ``url_key``, then ``timestamp``, so a URL's captures are contiguous; ties are broken
    deterministically. A URL with many captures may span several partitions. Each row contains the record's
    fields and its CDXJ ``line``. The result is empty if there are no archives.
    """
    if fan_in < 2:
        raise ValueError("a merge needs a fan-in of at least 2")
    runs_df = Scratch.lasting(spark).store(
        scan_archives(spark, input_dir).mapInArrow(_build_sorted_runs, _BLOCK_SCHEMA)
    )
    num_blocks, num_runs = runs_df.agg(count("*"), count_if(col("before") == 0)).first()
    num_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), num_blocks
    )
    blocks_df = _range_partition_runs(
        runs_df, _sample_range_boundaries(runs_df, num_blocks, num_partitions)
    )
    while True:
        num_runs = max(math.ceil(num_runs / fan_in), 1)
        blocks_df = (
            blocks_df.withColumn("run", pmod("run", lit(num_runs)))
            .repartition("part", "run")
            .sortWithinPartitions("part", "run", "after")
            .mapInArrow(_merge_runs, _BLOCK_SCHEMA)
        )
        if num_runs == 1:
            break
    lines_df = blocks_df.select(
        "part", "before", posexplode("lines").alias("at", "line")
    )
    fields = split("line", " ", 3)
    return lines_df.select(
        "part",
        (col("before") + col("at")).alias("position"),
        fields[0].alias("url_key"),
        fields[1].alias("timestamp"),
        inline(array(from_json(fields[2], RECORD_FIELDS))),
        "line",
    )


def write_index(index_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``build_capture_index`` as CDXJ text files whose paths sort in index order."""
    output_df = index_df.select(
        format_string("%08d", "part").alias("part"), "position", "line"
    )
    output_df.sortWithinPartitions("part", "position").drop(
        "position"
    ).write.partitionBy("part").text(output_dir)


def url_key(url: str) -> str:
    """An address in a form that sorts by site: ``http://www.Example.org/a?y=1&x=2#top`` is ``org,example)/a?x=2&y=1``.

    Case, the scheme, a user, ``www``, a default port, a closing slash, the order of the parameters and
    the fragment make no difference. Anything that is not an address is its own key.
    """
    normalized = quote(url, bytes(range(0x21, 0x7F))).lower()
    base_url, _, query = normalized.partition("#")[0].partition("?")
    if not (match := _URL_PATTERN.fullmatch(base_url)):
        return normalized
    host = re.sub(r"^www\d*\.", "", match["host"]).strip(".")
    port = (
        f":{match['port']}"
        if match["port"] not in (None, "", _DEFAULT_PORTS.get(match["scheme"]))
        else ""
    )
    path = (match["path"] or "").rstrip("/") or "/"
    return f"{','.join(reversed(host.split('.')))}{port}){path}{query and '?' + '&'.join(sorted(query.split('&')))}"


def loser_tree_merge(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Merge sorted runs with a loser tree, using one comparison per tree level for each line.

    Each internal node stores the run that lost the comparison there, so advancing the winning run
    only requires repeating the comparisons on its path to the root.
    """
    heads = [next(run, None) for run in runs]

    def precedes(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    num_runs = len(runs)
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    winner = winners[1] if runs else None
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _build_sorted_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for name, content in iter_archive_contents(batches):
        lines = sorted(
            f"{url_key(record['url'])} {re.sub('[^0-9]', '', record['date'])[:14]} {json.dumps(record)}"
            for record, _ in read_captures(name, content)
        )
        yield from _to_record_batches(
            _blocks(0, xxhash.xxh32_intdigest(name.encode()), lines)
        )


def _sample_range_boundaries(
    runs_df: DataFrame, num_blocks: int, num_partitions: int
) -> list[str]:
    """Estimate boundaries for evenly sized range partitions from a bounded sample of at most one line per block."""
    lines_df = runs_df.select(
        get("lines", pmod(F.hash("run", "before"), size("lines"))).alias("line")
    )
    sample_df = sample_by_hash(
        lines_df, num_blocks, num_partitions * _SAMPLES_PER_PART, "line"
    )
    sample = sorted(
        line
        for (line,) in sample_df.select(
            F.left("line", lit(_MAX_BOUNDARY_LENGTH))
        ).collect()
    )
    return [
        sample[len(sample) * partition_id // num_partitions]
        for partition_id in range(1, num_partitions)
    ]


def _range_partition_runs(runs_df: DataFrame, boundaries: list[str]) -> DataFrame:
    def split_blocks(blocks: Iterable[dict]) -> Iterator[dict]:
        for block in blocks:
            prev_partition_id = bisect_right(boundaries, block["after"])
            for partition_id, lines in groupby(
                block["lines"], lambda line: bisect_right(boundaries, line)
            ):
                prev_line = block["after"] if partition_id == prev_partition_id else ""
                yield block | {
                    "part": partition_id,
                    "after": prev_line,
                    "lines": list(lines),
                }

    return runs_df.mapInArrow(
        lambda batches: _to_record_batches(split_blocks(_iter_rows(batches))),
        _BLOCK_SCHEMA,
    )


def _merge_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (partition_id, run_id), blocks in groupby(
        _iter_rows(batches), itemgetter("part", "run")
    ):
        yield from _to_record_batches(
            _blocks(partition_id, run_id, loser_tree_merge(_open_runs(blocks)))
        )


def _open_runs(blocks: Iterator[dict]) -> list[Iterator[str]]:
    """Return one line iterator per run from a stream of blocks sorted by ``after``.

    This is the order in which the merge consumes blocks: when a run exhausts its current block,
    either the next block in the stream continues that run or the run is finished.
    """
    next_block = next(blocks, None)

    def consume_block() -> list[str]:
        nonlocal next_block
        lines, next_block = next_block["lines"], next(blocks, None)
        return lines

    def iter_run(lines: list[str]) -> Iterator[str]:
        yield from lines
        while next_block and next_block["after"] == lines[-1]:
            lines = consume_block()
            yield from lines

    runs = []
    while next_block and not next_block["after"]:
        runs.append(iter_run(consume_block()))
    return runs


def _blocks(partition_id: int, run_id: int, lines: Iterable[str]) -> Iterator[dict]:
    prev_line, offset = "", 0
    for block in batched(lines, LINES_PER_BLOCK):
        yield {
            "part": partition_id,
            "run": run_id,
            "after": prev_line,
            "before": offset,
            "lines": list(block),
        }
        prev_line, offset = block[-1], offset + len(block)


def _to_record_batches(blocks: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    return (pa.RecordBatch.from_pylist(list(chunk)) for chunk in batched(blocks, 256))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row
        for batch in batches
        for start in range(0, len(batch), 256)
        for row in batch[start : start + 256].to_pylist()
    )
