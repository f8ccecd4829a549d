"""Substring joins that match names and labels to the terms they contain without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    struct,
    when,
)

from tablecraft.functions.columns import ColumnLike, column
from tablecraft.operators.cleaning import with_pushdown_barrier
from tablecraft.operators.joins import Lookup, fits_broadcast, lookup_join
from tablecraft.sources.workspace import materialize

# Each term is indexed by a prefix (its anchor), using the largest of these lengths that fits the term.
ANCHOR_SIZES = (1, 3, 8)
# Maximum number of terms to match with inline expressions instead of a join.
INLINE_TERMS = 64


def find_substring_matches(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return distinct ``(text, term)`` pairs where the term is a non-empty literal substring of the text.

    At each text offset, look up the lengths of the terms with a matching prefix, then equi-join only
    those substrings to the terms. The result is exact, and the cost scales with the total length of
    the distinct texts rather than the number of texts times the number of terms.
    """
    term_lookup = Lookup.of(
        terms.select("term").filter(col("term") != "").distinct(), "term"
    )
    anchor_size = greatest(
        *(when(length("term") >= size, size) for size in ANCHOR_SIZES)
    )
    lengths_by_anchor = term_lookup.table.groupBy(
        left("term", anchor_size).alias("anchor")
    ).agg(collect_set(length("term")).alias("lengths"))
    # Key positions by a text ID to avoid shuffling a long text once per position.
    distinct_texts = texts.select("text").filter(col("text") != "").distinct()
    texts_with_id = materialize(
        distinct_texts.withColumn("text_no", monotonically_increasing_id())
    )
    ngrams = regexp_extract_all(
        "text", lit(f"(?s)(?=(.{{1,{max(ANCHOR_SIZES)}}}))."), 1
    )
    anchors = array(*(left("opening", lit(size)) for size in ANCHOR_SIZES))
    positions = texts_with_id.select(
        "text_no", posexplode(ngrams).alias("skipped", "opening")
    ).select("text_no", "skipped", explode(anchors).alias("anchor"))
    anchor_matches = (
        lookup_join(positions, lengths_by_anchor, "anchor", "inner")
        .groupBy("text_no")
        .agg(collect_list(struct("skipped", "lengths")).alias("hits"))
    )
    candidate_texts = texts_with_id.join(anchor_matches, "text_no")
    # A shuffle join scans the candidates twice, first to find hot keys. Materialize to avoid rerunning the joins above.
    if not fits_broadcast(texts.sparkSession, term_lookup.size_in_bytes):
        candidate_texts = materialize(candidate_texts)
    candidates = (
        candidate_texts.selectExpr("text", "inline(hits)")
        .selectExpr("text", "skipped", "explode(lengths) AS length")
        .selectExpr("text", "substring(text, skipped + 1, length) AS term")
    )
    return term_lookup.attach(candidates, "left_semi").select("text", "term").distinct()


def with_first_contained_term(
    rows: DataFrame, text: ColumnLike, vocabulary: DataFrame, output: str
) -> DataFrame:
    """Add the ``vocabulary`` term found in ``text`` with the lowest ``priority`` value, or null if none match."""
    vocabulary = vocabulary.filter(col("term") != "")
    rows = with_pushdown_barrier(rows, "_text", column(text))
    top_terms = vocabulary.orderBy("priority", "term").take(INLINE_TERMS + 1)
    if len(top_terms) <= INLINE_TERMS:
        match_exprs = [
            when(col("_text").contains(row["term"]), row["term"]) for row in top_terms
        ]
        return rows.withColumn(
            output, coalesce(*match_exprs, lit(None).cast("string"))
        ).drop("_text")

    matches = find_substring_matches(
        rows.select(col("_text").alias("text")), vocabulary
    )
    first_terms = (
        lookup_join(matches, vocabulary, "term", "inner")
        .groupBy(col("text").alias("_text"))
        .agg(min_by("term", struct("priority", "term")).alias("_term"))
    )
    return (
        lookup_join(rows, first_terms, "_text")
        .withColumn(output, col("_term"))
        .drop("_text", "_term")
    )
