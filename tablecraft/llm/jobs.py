"""Jobs that apply the corpus operators to their tables. Each takes a SparkSession and an input directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role,
text). These jobs report digests and counts, which can be compared between runs; the operators themselves
return the texts, ids, spans and files.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tablecraft.llm import (
    decontamination,
    jaccard_join,
    language_id,
    licenses,
    piece_encoding,
    substring_dedup,
)
from tablecraft.llm.capture_index import build_capture_index, write_index
from tablecraft.llm.conversation_repair import (
    build_repair_report,
    repair_segments,
    explode_repaired_turns,
)
from tablecraft.llm.html_text import main_text
from tablecraft.llm.manifest import DOCUMENT_FIELDS, Manifest
from tablecraft.llm.minhash_dedup import minhash_components
from tablecraft.llm.permutation_index import nearest_neighbours, select_valid_vectors
from tablecraft.llm.tables import read_corpus_table, resolve_tokenizer_path
from tablecraft.llm.token_counts import TokenCounter, count_tokens
from tablecraft.llm.warc import write_archives
from tablecraft.sources.editions import Editions, resolve_output_dir, publish


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, and report digests of the token ids and decoded text."""
    model = piece_encoding.PieceModel.load(resolve_tokenizer_path(tokenizer))
    return piece_encoding.encode(
        _read_document_texts(spark, data_dir), model, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _list_digest(col("ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files, with revisit records for duplicate payloads, and return the index built from them."""
    with publish(spark, output_dir, "page_archives") as version:
        write_archives(
            read_corpus_table(spark, data_dir, "pages", "page_id", "url", "html"),
            version.path("archives"),
        )
        index = build_capture_index(spark, version.path("archives"))
        index = version.write_table("captures", index)
        write_index(index, version.path("index"))
    return index.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "timestamp",
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window: int = decontamination.WINDOW_WORDS
) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage, and the benchmark items matched."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.with_overlap(
        _read_document_texts(spark, data_dir), benchmark, window
    ).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        size("overlap.items").cast("long").alias("n_items"),
        _list_digest(col("overlap.items")).alias("items_sha256"),
        (col("overlap.n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing navigation, ads, comments and markup."""
    pages = read_corpus_table(spark, data_dir, "pages", "page_id", "url", "html")
    articles = pages.select("page_id", "url", main_text("html").alias("text"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def find_nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    neighbours: int = 20,
    query_every: int = 20,
    recall: float = 0.97,
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of each one whose id is a multiple of ``query_every``."""
    vectors = select_valid_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return nearest_neighbours(vectors, col("id") % query_every == 0, neighbours, recall)


def license_report(
    spark: SparkSession,
    data_dir: str,
    threshold: float = licenses.THRESHOLD,
    templates: Mapping[str, str] = licenses.TEMPLATES,
) -> DataFrame:
    """Label each document with the licenses whose phrases or notices it contains.

    ``templates`` maps the text of each notice, which should be one sentence, to its label.
    """
    return licenses.LicenseScan.of(
        _read_document_texts(spark, data_dir), templates=templates
    ).report(threshold)


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = jaccard_join.THRESHOLD
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates."""
    return jaccard_join.jaccard_components(
        _read_document_texts(spark, data_dir), threshold
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    token_limit: int = 4096,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the tokens in each document. Reruns with the same ``output_dir`` encode only new texts."""
    counter = TokenCounter.load(resolve_tokenizer_path(tokenizer))
    counts = count_tokens(
        _read_document_texts(spark, data_dir),
        counter,
        resolve_output_dir(spark, output_dir, "token_count_cache"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > token_limit)


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = substring_dedup.WINDOW_WORDS
) -> DataFrame:
    """Count each document's words in duplicated passages, and report a digest of the remaining words."""
    deduplicated_text = coalesce("repeats.kept_text", "text", lit(""))
    normalized_text = trim(
        regexp_replace(deduplicated_text, r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return substring_dedup.with_repeats(
        _read_document_texts(spark, data_dir), window
    ).select(
        "doc_id",
        "repeats.n_words",
        "repeats.n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = read_corpus_table(
        spark, data_dir, "documents", "doc_id", "text", "lang"
    ).withColumn("held_out", held_out)
    predictions = docs.withColumn(
        "guess",
        language_id.identify_language(
            "text", language_id.train(docs.filter("NOT held_out"))
        ),
    )
    return predictions.select(
        "doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score"
    )


def conversation_repairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the repaired turns of each conversation, and report the issues found and edits applied."""
    segments = repair_segments(spark.read.parquet(f"{data_dir}/conversations.parquet"))
    with publish(spark, output_dir, "repaired_conversations") as version:
        version.write_table("turns", explode_repaired_turns(segments))
    return build_repair_report(segments)


def document_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Merkle manifest with a single root hash and an inclusion proof for each document."""
    manifest = Manifest.of(
        read_corpus_table(spark, data_dir, "documents", *DOCUMENT_FIELDS)
    )
    with publish(spark, output_dir, "document_manifest") as version:
        return version.write_table("entries", manifest.entries)


def verify_documents(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Check whether each document is unchanged since ``document_manifest`` last wrote to ``output_dir``."""
    documents = read_corpus_table(spark, data_dir, "documents", *DOCUMENT_FIELDS)
    return (
        _load_manifest(spark, output_dir)
        .verify(documents)
        .selectExpr("key AS doc_id", "root", "verified")
    )


def changed_documents(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """List the documents that were added, removed or changed since ``document_manifest`` wrote to ``output_dir``."""
    stored_manifest = _load_manifest(spark, output_dir)
    current_manifest = Manifest.of(
        read_corpus_table(spark, data_dir, "documents", *DOCUMENT_FIELDS)
    )
    return stored_manifest.changes(current_manifest).withColumnRenamed("key", "doc_id")


def minhash_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group near duplicates by their MinHash signatures, and flag the document to keep in each group."""
    return minhash_components(_read_document_texts(spark, data_dir), threshold)


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents", "doc_id", "text")


def _load_manifest(spark: SparkSession, output_dir: str) -> Manifest:
    version = Editions(spark, output_dir, "document_manifest").current()
    if version is None:
        raise FileNotFoundError(f"there is no manifest in {output_dir}")
    return Manifest(version.read_table("entries"))


def _list_digest(values: Column) -> Column:
    return sha2(array_join(values, ","), 256)
