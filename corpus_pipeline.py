"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes a SparkSession, the full output of the previous stage, and the input table directory.
All stages except the last preserve the input columns, including extra ones, and update ``n_chars`` when
text is removed. Stages accept nulls in any column, duplicate rows, and texts of any length without
truncation; empty input yields empty output. Extra columns may have any name, but the last stage
overwrites any that match its four output columns.
"""

import sys
from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, size

from tablecraft.cli import main
from tablecraft.llm import (
    decontamination,
    jaccard_join,
    language_id,
    piece_encoding,
    substring_dedup,
)
from tablecraft.llm.scratch import Scratch
from tablecraft.llm.tables import unique_column_name, resolve_tokenizer_path
from tablecraft.sources.editions import Editions


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents clearly in an unknown language."""
    return language_id.filter_by_language(docs, language_id.train(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every long passage that occurs more than once, and drop documents left empty."""
    return substring_dedup.remove_repeats(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents that are mostly contaminated."""
    return decontamination.decontaminate(
        docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, replacing ``text`` with ``text_sha256``, ``ids``, ``n_tokens`` and ``is_lossless``.

    ``is_lossless`` is true if decoding reproduces the text. Existing columns with these names are overwritten.
    """
    model = piece_encoding.PieceModel.load(resolve_tokenizer_path())
    temp_names = {
        name: unique_column_name(docs, name.lower())
        for name in docs.columns
        if name.lower() == "decoded"
    }
    hashed_df = docs.withColumnsRenamed(temp_names).withColumn(
        "text_sha256", sha2(coalesce("text", lit("")), 256)
    )
    metric_cols = {
        "n_tokens": size("ids").cast("long"),
        "is_lossless": sha2("decoded", 256) == col("text_sha256"),
    }
    encoded_df = (
        piece_encoding.encode(hashed_df, model, round_trip=True)
        .withColumns(metric_cols)
        .drop("decoded")
    )
    return encoded_df.withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, progress_dir: str | None = None) -> DataFrame:
    """Take ``<sf_dir>/documents.parquet`` through all stages, each written as Parquet and read back for the next.

    A stage's working tables are removed once its result is stored, and that result once the next one is.
    With a ``progress_dir`` the results stay there instead, and a run that is given the same folder and
    input again resumes after the last stage that finished.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with ExitStack() as previous_stack:
        for name, stage in STAGES:
            if progress_dir:
                docs = _load_or_compute(
                    Editions(spark, progress_dir, name),
                    partial(stage, spark, docs, sf_dir),
                )
                continue
            with ExitStack() as current_stack:
                is_last = name == STAGES[-1][0]
                scratch = (
                    Scratch.lasting(spark)
                    if is_last
                    else current_stack.enter_context(Scratch.passing(spark))
                )
                with Scratch.limit(spark):
                    docs = scratch.store(stage(spark, docs, sf_dir))
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
    return docs


def _load_or_compute(output: Editions, compute: Callable[[], DataFrame]) -> DataFrame:
    if output.current() is None:
        with output.publish() as version, Scratch.limit(output.spark):
            version.write_table("documents", compute())
    return output.current().read_table("documents")


if __name__ == "__main__":
    main(["run", "corpus_pipeline", *sys.argv[1:]], {"corpus_pipeline": run})
