"""SentencePiece encoding over a corpus's deduplicated chunks, and decoding.

A chunk is a word plus its leading whitespace markers. If no piece in the model spans a chunk
boundary, a text's token ids are the concatenation of its chunks' ids. Each block sends its
distinct chunks to their assigned shards, the shards encode each distinct chunk in the corpus
once, and the block joins the returned ids back by position.
"""

import math
import re
import sys
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64
from sentencepiece import SentencePieceProcessor

from tablecraft.functions.columns import ColumnLike, column
from tablecraft.llm.blocks import Blocks
from tablecraft.llm.scratch import Scratch
from tablecraft.llm.words import (
    binary_array,
    digests,
    offsets,
    batch_by_bytes,
    iter_utf8_bytes,
)

SPACE_MARKER = "▁"
# A block's distinct chunks are a fraction of its size, and larger messages compress better.
BLOCKS_PER_SHARD = 3
MAX_RANGES = 512
_SAMPLES_PER_RANGE = 128


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model. If it is not ``separable`` at space markers, each text is a single chunk."""

    serialized: bytes
    separable: bool
    id_type: np.dtype

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a ``.model`` file from the driver's local filesystem; executors do not need a copy."""
        serialized = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=serialized)
        id_type = np.dtype("<u2" if processor.vocab_size() <= 1 << 16 else "<i4")
        return cls(serialized, _is_separable(processor), id_type)

    def processor(self) -> SentencePieceProcessor:
        """Create a single-threaded ``SentencePieceProcessor`` for this model."""
        return SentencePieceProcessor(model_proto=self.serialized, num_threads=1)

    def chunks(self, texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return all chunks of the texts, with markers written as spaces, and each text's chunk offsets."""
        if self.separable:
            texts = [text.replace(SPACE_MARKER.encode(), b" ") for text in texts]
        prefixed = [text and b" " + text for text in texts]
        data = b"".join(prefixed)
        text_offsets = offsets([len(text) for text in prefixed])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.separable:
            is_space = np.frombuffer(data, np.uint8) == ord(" ")
            is_boundary[1:-1] = is_space[1:] > is_space[:-1]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        return binary_array(data, chunk_offsets), np.searchsorted(
            chunk_offsets, text_offsets
        )

    def segment(self, chunks: pa.Array) -> pa.Array:
        """Encode each chunk and return its token ids as the raw bytes of an ``id_type`` array."""
        processor = self.processor()
        marker_ids = [processor.piece_to_id(SPACE_MARKER)]
        data, lengths = [], []
        for batch in batch_by_bytes(chunks.to_numpy(zero_copy_only=False), 1 << 17):
            # SentencePiece adds the leading marker back itself, unless the input is empty.
            encoded = processor.encode([chunk[1:] for chunk in batch])
            encoded = [
                marker_ids if chunk == b" " else ids
                for chunk, ids in zip(batch, encoded)
            ]
            lengths += map(len, encoded)
            data.append(
                np.array(
                    [piece for ids in encoded for piece in ids], self.id_type
                ).tobytes()
            )
        return binary_array(b"".join(data), offsets(lengths) * self.id_type.itemsize)

    def decode(self, ids: pa.Array | pa.ChunkedArray) -> pa.Array:
        """Decode each list of token ids to text. A null list decodes to null."""
        processor = self.processor()
        texts = (
            processor.decode(row.values.to_numpy().tolist()) if row.is_valid else None
            for row in ids
        )
        return pa.array(texts, pa.string())


def encode(docs: DataFrame, model: PieceModel, round_trip: bool = False) -> DataFrame:
    """Replace ``text`` with its token ``ids``. With ``round_trip``, also decode the ids into ``decoded``.

    The ids match SentencePiece's output exactly, without sampling or BOS/EOS ids. Null or empty text
    yields no ids, and long texts are never truncated. Duplicate rows are preserved. All other columns
    pass through unchanged, unless an output column has the same name. Empty input yields empty output.
    """
    blocks = Blocks.of(docs, Scratch.lasting(docs.sparkSession))
    shard_plan = _plan_shards(blocks, model)

    def build_requests(texts: pa.ChunkedArray) -> dict[int, bytes]:
        return _BlockChunks(model, texts, shard_plan).by_shard()

    def encode_shard(requests: list[bytes]) -> list[bytes]:
        requested_chunks = pa.chunked_array(map(_unpack, requests)).dictionary_encode()
        ids = model.segment(requested_chunks.chunk(0).dictionary)
        return [_pack(ids.take(chunks.indices)) for chunks in requested_chunks.chunks]

    def assemble_results(
        texts: pa.ChunkedArray, responses: pa.Table
    ) -> pa.ChunkedArray:
        ids = _BlockChunks(model, texts, shard_plan).ids(
            responses.sort_by("shard")["answer"].to_pylist()
        )
        return pa.table(
            [ids, model.decode(ids)] if round_trip else [ids], list(fields)
        ).to_struct_array()

    fields = {"ids": "array<int>"} | ({"decoded": "string"} if round_trip else {})
    data_type = f"struct<{', '.join(map(' '.join, fields.items()))}>"
    encoded_df = blocks.annotate(
        blocks.ask(build_requests, encode_shard), assemble_results, data_type
    )
    return encoded_df.select(*blocks.originals("text", *fields), "result.*")


def decode(ids: ColumnLike, model: PieceModel) -> Column:
    """Decode an array of token ids to text. A null array returns null; an unknown id raises an error."""

    @arrow_udf("string")
    def decoded(batch: pa.Array) -> pa.Array:
        return model.decode(batch)

    return decoded(column(ids))


@dataclass(frozen=True)
class _ShardPlan:
    """Assigns chunks to shards by lexicographic range, with each range hashed across ``lanes`` shards.

    Unlike hash partitioning, this keeps similar chunks together, so they compress well at any shard count.
    """

    bounds: list[bytes]
    lanes: int

    def owners(self, sorted_chunks: pa.Array) -> np.ndarray:
        splits = [
            bisect_left(sorted_chunks, bound, key=lambda chunk: chunk.as_py())
            for bound in self.bounds
        ]
        range_ids = np.repeat(
            np.arange(len(splits) + 1, dtype=np.uint64),
            np.diff([0, *splits, len(sorted_chunks)]),
        )
        return (
            range_ids
            if self.lanes == 1
            else range_ids * self.lanes + digests(sorted_chunks)[0] % self.lanes
        )


def _plan_shards(blocks: Blocks, model: PieceModel) -> _ShardPlan:
    """Choose ranges of similar byte size, using a bounded sample of chunks from one block's worth of rows."""

    def extract_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in batch_by_bytes(
            text for batch in batches for text in iter_utf8_bytes(batch["text"])
        ):
            chunks = model.chunks(texts)[0].unique().cast(pa.binary())
            yield pa.record_batch(
                {
                    "opening": pc.binary_slice(chunks, 0, 64),
                    "length": pc.binary_length(chunks),
                }
            )

    num_shards = math.ceil(blocks.count / BLOCKS_PER_SHARD)
    sampled_df = blocks.table.select("text").sample(1 / blocks.count, seed=0)
    prefixes_df = sampled_df.mapInArrow(
        extract_prefixes, "opening binary, length int"
    ).distinct()
    sample = sorted(
        prefixes_df.orderBy(xxhash64("opening")).take(
            min(num_shards, MAX_RANGES) * _SAMPLES_PER_RANGE
        )
    )
    num_ranges = max(len(sample) // _SAMPLES_PER_RANGE, 1)
    byte_offsets = offsets([length for _, length in sample])
    splits = (
        np.searchsorted(
            byte_offsets,
            byte_offsets[-1] * np.arange(1, num_ranges) // num_ranges,
            "right",
        )
        - 1
    )
    return _ShardPlan(
        [bytes(sample[split].opening) for split in splits],
        math.ceil(num_shards / num_ranges),
    )


class _BlockChunks:
    """A block's distinct chunks, sorted by shard and content, with their positions in the block's texts."""

    def __init__(
        self, model: PieceModel, texts: pa.ChunkedArray, shard_plan: _ShardPlan
    ):
        self._id_type = model.id_type
        batches = [
            model.chunks(batch) for batch in batch_by_bytes(iter_utf8_bytes(texts))
        ]
        self._text_bounds = [text_offsets for _, text_offsets in batches]
        dict_encoded = pa.concat_arrays(
            [chunks for chunks, _ in batches]
        ).dictionary_encode()
        lexical_order = pc.sort_indices(dict_encoded.dictionary).to_numpy()
        shard_ids = shard_plan.owners(dict_encoded.dictionary.take(lexical_order))
        order = lexical_order[np.argsort(shard_ids, kind="stable")]
        self._owners = np.sort(shard_ids)
        self._chunks = dict_encoded.dictionary.take(order)
        self._codes = np.argsort(order).astype(np.int32)[
            dict_encoded.indices.to_numpy()
        ]

    def by_shard(self) -> dict[int, bytes]:
        shard_ids, counts = np.unique(self._owners, return_counts=True)
        messages = (
            _pack(self._chunks[start:end]) for start, end in pairwise(offsets(counts))
        )
        return dict(zip(shard_ids.tolist(), messages))

    def ids(self, responses: list[bytes]) -> pa.ChunkedArray:
        """Reassemble each text's token ids from the shard responses, which must be sorted by shard."""
        ids_by_chunk = pa.chunked_array(
            map(_unpack, responses), pa.large_binary()
        ).combine_chunks()
        id_lists, codes = [], self._codes
        for text_offsets in self._text_bounds:
            data, byte_offsets = _get_data_and_offsets(
                ids_by_chunk.take(codes[: text_offsets[-1]])
            )
            ids = np.frombuffer(data, self._id_type).astype(np.int32)
            id_lists.append(
                pa.ListArray.from_arrays(
                    byte_offsets[text_offsets] // self._id_type.itemsize, ids
                )
            )
            codes = codes[text_offsets[-1] :]
        return pa.chunked_array(id_lists)


def _is_separable(processor: SentencePieceProcessor) -> bool:
    """Check that normalization only marks spaces and the start of text, and pieces only have leading markers."""
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    if SPACE_MARKER not in pieces or any(
        SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
    ):
        return False
    all_chars = re.sub(
        "[\ud800-\udfff]", "", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    probe = f" {all_chars}  é "
    return processor.normalize(probe) == f" {probe}".replace(" ", SPACE_MARKER)


def _get_data_and_offsets(values: pa.LargeBinaryArray) -> tuple[pa.Buffer, np.ndarray]:
    """Return the array's contiguous data buffer and the value offsets into it."""
    _, value_offsets, data = values.buffers()
    value_offsets = np.frombuffer(value_offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return data[value_offsets[0] : value_offsets[-1]], value_offsets - value_offsets[0]


def _pack(values: pa.LargeBinaryArray) -> bytes:
    """Serialize the values as two zstd frames: their lengths, split into byte planes, then their data."""
    data, value_offsets = _get_data_and_offsets(values)
    byte_planes = np.diff(value_offsets).astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(byte_planes.tobytes()) + zstandard.compress(data)


def _unpack(message: bytes) -> pa.LargeBinaryArray:
    decompressor = zstandard.ZstdDecompressor().decompressobj()
    byte_planes = np.frombuffer(decompressor.decompress(message), np.uint8).reshape(
        4, -1
    )
    lengths = np.frombuffer(byte_planes.T.tobytes(), "<u4")
    return binary_array(
        zstandard.decompress(decompressor.unused_data), offsets(lengths)
    )
