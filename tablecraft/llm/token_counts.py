"""Token counting with a cache keyed by content digest, to avoid re-encoding texts within or across runs."""

import hashlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    replace,
    sha2,
    unhex,
    zeroifnull,
)
from tokenizers import Tokenizer

from tablecraft.functions.columns import column
from tablecraft.llm.bloom import MAX_BLOCKS, apply_bloom_filter
from tablecraft.llm.piece_encoding import SPACE_MARKER, PieceModel
from tablecraft.llm.scratch import Scratch
from tablecraft.llm.words import offsets, batch_by_bytes, iter_utf8_bytes
from tablecraft.operators.joins import Lookup, fits_broadcast, salted_join
from tablecraft.sources.files import exists
from tablecraft.sources.tables import create_literal_table

_CACHE_SCHEMA = "digest binary, n_tokens bigint"


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens with a tokenizer. ``version`` is a digest of the tokenizer file and library version."""

    version: str
    count: Callable[[Iterable[bytes]], list[int]]
    space_alias: str = " "

    @classmethod
    def load(cls, path: str) -> "TokenCounter":
        """Load a SentencePiece ``.model`` file or a Hugging Face tokenizers ``.json`` file."""
        content = Path(path).read_bytes()
        if path.endswith(".model"):
            model = PieceModel.load(path)
            space_alias = SPACE_MARKER if model.separable else " "
            return cls(
                _tokenizer_fingerprint("sentencepiece", content),
                partial(_count_pieces, model),
                space_alias,
            )
        if path.endswith(".json"):
            return cls(
                _tokenizer_fingerprint("tokenizers", content),
                partial(_count_tokens, content),
            )
        raise ValueError(f"a tokenizer file ends in .model or .json: {path}")

    def normalize(self, text: Column) -> Column:
        """Canonicalize texts that tokenize identically: map null to empty and ``space_alias`` to a space."""
        return replace(coalesce(text, lit("")), lit(self.space_alias), lit(" "))


@dataclass(frozen=True)
class CountCache:
    """An append-only Parquet cache of token counts for one tokenizer version."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(
        cls, spark: SparkSession, cache_dir: str, counter: TokenCounter
    ) -> "CountCache":
        """Open the partition of ``cache_dir`` for ``counter``, which does not need to exist yet."""
        return cls(spark, f"{cache_dir}/tokenizer={counter.version}")

    def is_new(self) -> bool:
        """Return True if the cache has never been written to."""
        return not exists(self.spark, self.folder)

    def entries(self) -> DataFrame:
        """Read the cached ``digest`` and ``n_tokens`` rows. Interrupted or concurrent runs may leave duplicates."""
        if self.is_new():
            return create_literal_table(self.spark, [], _CACHE_SCHEMA)
        return self.spark.read.schema(_CACHE_SCHEMA).parquet(self.folder)

    def append(self, entries: DataFrame) -> None:
        """Append entries to the cache."""
        entries.write.parquet(self.folder, mode="append")


def count_tokens(
    docs: DataFrame,
    counter: TokenCounter,
    cache_dir: str,
    key: str = "doc_id",
    filter_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return each row's ``key`` with the UTF-8 size (``n_bytes``) and token count (``n_tokens``) of its ``text``.

    Only distinct texts missing from the cache are encoded, without truncation or special tokens, and
    their counts are appended to the cache. Cached texts are filtered at the scan to avoid shuffling them,
    using a broadcast of the missing digests if it fits, or else a Bloom filter of at most ``filter_blocks``
    blocks. Null text is treated as empty, keys may be null or duplicated, and other columns are ignored.
    Empty input yields empty output.
    """
    spark = docs.sparkSession
    cache = CountCache.open(spark, cache_dir, counter)
    normalized_df = docs.select(
        column(key).alias("key"),
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        counter.normalize(col("text")).alias("content"),
    ).withColumn("digest", unhex(sha2("content", 256)))
    digests_df = Scratch.lasting(spark).store(normalized_df.drop("content"))

    @arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(counter.count(iter_utf8_bytes(texts)), pa.int64())

    misses = Lookup.of(
        digests_df.select("digest")
        .distinct()
        .join(cache.entries(), "digest", "left_anti"),
        "digest",
    )
    if misses.size_in_bytes:
        texts_df = normalized_df.select("digest", "content")
        if not (cache.is_new() or fits_broadcast(spark, misses.size_in_bytes)):
            texts_df = apply_bloom_filter(
                texts_df, misses.table, "digest", filter_blocks
            )
        uncached_df = misses.attach(
            texts_df.dropDuplicates(["digest"]), "left_semi", even_keys=True
        )
        cache.append(
            uncached_df.select("digest", count_tokens_udf("content").alias("n_tokens"))
        )

    counts_df = (
        cache.entries().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    )
    return salted_join(digests_df, counts_df, "digest").select(
        col("key").alias(key), "n_bytes", "n_tokens"
    )


def _tokenizer_fingerprint(library: str, content: bytes) -> str:
    return hashlib.sha256(
        f"{library} {version(library)}\n".encode() + content
    ).hexdigest()


def _count_pieces(model: PieceModel, texts: Iterable[bytes]) -> list[int]:
    counts = []
    for batch in batch_by_bytes(texts, 1 << 22):
        chunks, text_offsets = model.chunks(batch)
        dict_encoded = chunks.dictionary_encode()
        piece_counts = (
            pc.binary_length(model.segment(dict_encoded.dictionary)).to_numpy()
            // model.id_type.itemsize
        )
        counts += np.diff(
            offsets(piece_counts[dict_encoded.indices.to_numpy()])[text_offsets]
        ).tolist()
    return counts


def _count_tokens(definition: bytes, texts: Iterable[bytes]) -> list[int]:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return [
        len(tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False))
        for text in texts
    ]
