"""Features from the ``reviews`` column, a serialized list of up to two titles followed by their dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    datediff,
    lit,
    regexp_extract,
    size,
    unix_date,
    when,
)

from tablecraft.functions.columns import flag
from tablecraft.functions.dates import month_first_date
from tablecraft.functions.text import word_tokens
from tablecraft.operators.vocabulary import ItemFlags, in_head, in_tail, rank_items
from tablecraft.plans.restaurants.cuisines import COMMON_SHARE, RARE_SHARE
from tablecraft.plans.restaurants.steps import Transform

EMPTY_REVIEWS = "[[], []]"
WORD_PATTERN = "[a-z]{3,}"
STOP_WORDS = ("and", "for", "the")
NEGATION = "not"
# Match the first and last dates in a serialized list.
FIRST_DATE_PATTERN = r"\['([0-9]{2}/[0-9]{2}/[0-9]{4})"
LAST_DATE_PATTERN = r"([0-9]{2}/[0-9]{2}/[0-9]{4})'\]"


def tokenize_reviews() -> Column:
    """Split ``reviews`` into word tokens, dropping stop words and keeping duplicates."""
    return word_tokens("reviews", WORD_PATTERN, STOP_WORDS)


def has_no_reviews() -> Column:
    """Check whether ``reviews`` is null or has no entries."""
    return col("reviews").isNull() | (col("reviews") == EMPTY_REVIEWS)


def fit_sentiment(lexicon: DataFrame) -> Transform:
    """Return a transform adding ``count_review_words``, ``empty_review``, ``count_pos_words`` and ``count_neg_words``.

    ``lexicon`` holds the ``positive`` and ``negative`` lists from ``parse_word_lists``. Each lexicon word
    counts once per row. A negation, as in "not bad", subtracts one from the negative count.
    """
    sentiment_flags = ItemFlags(
        lexicon.groupBy(col("word").alias("item")).agg(
            bool_or(col("list_name") == "positive").alias("count_pos_words"),
            bool_or(col("list_name") == "negative").alias("count_neg_words"),
        )
    )
    features = {
        "count_review_words": size("_words"),
        "empty_review": flag(has_no_reviews()),
        "count_neg_words": col("count_neg_words")
        - flag(array_contains("_words", NEGATION)),
    }

    def add_sentiment_features(df: DataFrame) -> DataFrame:
        counts_df = sentiment_flags.with_counts(
            df.withColumn("_words", tokenize_reviews()), "_words", "row_id"
        )
        return counts_df.withColumns(features).drop("_words")

    return add_sentiment_features


def fit_review_dates(restaurants: DataFrame) -> Transform:
    """Return a transform adding ``review_date_count``, ``review_date_delta`` and ``review_recency``.

    Recency is measured in days from the latest review in the table rather than today, so results are reproducible.
    """
    date_strings = {
        "_opening": regexp_extract("reviews", FIRST_DATE_PATTERN, 1),
        "_closing": regexp_extract("reviews", LAST_DATE_PATTERN, 1),
    }
    first_date, last_date = map(month_first_date, date_strings)
    max_epoch_day = (
        restaurants.withColumns(date_strings)
        .agg(unix_date(F.max(last_date)))
        .first()[0]
    )
    features = {
        "review_date_count": when(has_no_reviews(), 0)
        .when(col("_opening") == col("_closing"), 1)
        .otherwise(2),
        "review_date_delta": F.abs(datediff(first_date, last_date)),
        "review_recency": lit(max_epoch_day) - unix_date(last_date) + 1,
    }
    return (
        lambda df: df.withColumns(date_strings)
        .withColumns(features)
        .drop(*date_strings)
    )


def build_review_vocabulary(
    restaurants: DataFrame,
    head_share: float = COMMON_SHARE,
    tail_share: float = RARE_SHARE,
) -> DataFrame:
    """Rank review tokens by frequency and flag the most and least frequent by cumulative share of occurrences."""
    return rank_items(restaurants, tokenize_reviews()).select(
        col("item").alias("token"),
        "occurrences",
        "place",
        "occurrences_before",
        in_head(head_share).alias("in_head"),
        in_tail(tail_share).alias("in_tail"),
    )
