"""Harmonise the crawled listings and the scoring set to a common schema and vocabulary."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, lower, replace

from tablecraft.functions.columns import flag, recode
from tablecraft.functions.dates import months_since, parse_duration_months
from tablecraft.functions.text import contains_any, extract_number
from tablecraft.operators.cleaning import union_train_and_test
from tablecraft.operators.substrings import with_first_contained_term
from tablecraft.plans.cars import vocabulary
from tablecraft.plans.listings.offers import parse_listings

# Month of the crawl, used as the reference date for ownership duration.
AS_OF_DATE = date(2021, 1, 1)

KEY_COLUMNS = ("source_id", "offer_pos")
CATEGORICAL_FEATURES = (
    "brand",
    "model_name",
    "vendor",
    "body_type",
    "color",
    "fuel_type",
    "vehicle_transmission",
    "drive",
    "wheel",
    "owners",
    "title_doc",
)
FLAG_FEATURES = ("hybrid", "private_seller", "showroom")
NUMERIC_FEATURES = (
    "engine",
    "engine_power",
    "mileage",
    "model_date",
    "production_date",
    "number_of_doors",
    "ownership_months",
    *FLAG_FEATURES,
)
FEATURES = (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
TEXT_FEATURES = ("engine", "engine_power", *FLAG_FEATURES)
TEXT_SOURCE_COLUMNS = ("trim_name", "engine_power", "description")

CRAWLED_SOURCE_COLUMNS = (
    *CATEGORICAL_FEATURES,
    *TEXT_SOURCE_COLUMNS,
    "mileage",
    "model_date",
    "production_date",
    "number_of_doors",
    "purchase_year",
    "purchase_month",
    "hidden",
    "price",
)


def extract_crawled_rows(pages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extract the given columns from every offer, keyed by the shared ``KEY_COLUMNS``."""
    return parse_listings(pages, columns).withColumnRenamed("page_id", "source_id")


def rows_to_score(cars: DataFrame) -> DataFrame:
    """Add the shared ``KEY_COLUMNS`` to the scoring set and parse its display strings into normalised values."""
    return cars.withColumns(
        {
            "source_id": col("sell_id"),
            "offer_pos": lit(0),
            "body_type": replace(lower("body_type"), lit(".")),
            "engine_power": extract_number("engine_power", r"\A([0-9]+)"),
            "ownership_months": parse_duration_months(
                "ownership", vocabulary.YEAR_STEMS, vocabulary.MONTH_STEMS
            ),
        }
    )


def body_types(scoring_df: DataFrame) -> DataFrame:
    """Return each body type from ``rows_to_score`` as ``term``, with its lowest ``source_id`` as ``priority``."""
    terms = scoring_df.groupBy(col("body_type").alias("term")).agg(
        F.min("source_id").alias("priority")
    )
    return terms.filter(col("term") != "")


def with_short_body_type(crawled: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Replace each crawled body type with the first ``body_types`` term it contains, or null."""
    return with_first_contained_term(
        crawled, lower("body_type"), body_types(scoring_df), "body_type"
    )


def with_display_words(crawled: DataFrame) -> DataFrame:
    """Map codes to display labels in any coded columns present. Unknown codes become null."""
    existing_columns = set(crawled.columns)
    return crawled.withColumns(
        {
            name: recode(name, labels)
            for name, labels in vocabulary.DISPLAY_LABELS.items()
            if name in existing_columns
        }
    )


def compute_ownership_months(as_of: date = AS_OF_DATE) -> Column:
    """Return the number of months from a crawled offer's purchase date to ``as_of``."""
    return months_since("purchase_year", "purchase_month", as_of)


def with_text_features(rows: DataFrame) -> DataFrame:
    """Add engine size and a hybrid flag from the trim name, and seller type flags from the description."""
    is_short = length("_text") < vocabulary.SHORT_DESCRIPTION_LENGTH
    features = {
        "engine": extract_number("trim_name", r"([0-9]\.[0-9])", "double"),
        "hybrid": flag(col("trim_name").contains(vocabulary.HYBRID_KEYWORD)),
        "private_seller": flag(
            is_short | contains_any("_text", vocabulary.PRIVATE_SELLER_KEYWORDS)
        ),
        "showroom": flag(contains_any("_text", vocabulary.SHOWROOM_KEYWORDS)),
    }
    return (
        rows.withColumn("_text", expr("lower(coalesce(description, ''))"))
        .withColumns(features)
        .drop("_text")
    )


def union_sources(
    crawled: DataFrame, scoring_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union both sources, keeping ``KEY_COLUMNS`` and the given columns."""
    return crawled.selectExpr(*KEY_COLUMNS, *columns).unionByName(
        scoring_df.selectExpr(*KEY_COLUMNS, *columns)
    )


def align_sources(
    offers: DataFrame, cars: DataFrame, as_of: date = AS_OF_DATE
) -> tuple[DataFrame, DataFrame]:
    """Return the valid crawled listings and the full scoring set, each with ``KEY_COLUMNS`` and ``FEATURES``.

    ``offers`` is the output of ``parse_listings`` and must contain ``CRAWLED_SOURCE_COLUMNS``. A listing is
    valid if it is visible, has a known body type, and has a non-null year, mileage and price.
    """
    scoring_df = rows_to_score(cars)
    complete_offers = offers.withColumnRenamed("page_id", "source_id").filter(
        "NOT hidden AND production_date IS NOT NULL AND mileage IS NOT NULL AND price IS NOT NULL"
    )
    crawled = (
        with_short_body_type(complete_offers, scoring_df)
        .filter("body_type IS NOT NULL")
        .transform(with_display_words)
        .transform(with_text_features)
        .withColumn("ownership_months", compute_ownership_months(as_of))
        .fillna(0, ["model_date", "number_of_doors"])
    )
    return crawled.selectExpr(*KEY_COLUMNS, *FEATURES, "price"), with_text_features(
        scoring_df
    ).selectExpr(*KEY_COLUMNS, *FEATURES)


def union_aligned_sources(crawled: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Union the outputs of ``align_sources``, setting ``is_train`` to 1 for crawled rows."""
    return union_train_and_test(crawled, scoring_df).selectExpr(
        *KEY_COLUMNS, "is_train", *FEATURES, "price"
    )


def fill_missing_values(rows: DataFrame) -> DataFrame:
    """Fill nulls in the columns where a missing value has a known meaning."""
    return rows.fillna(vocabulary.FILL_VALUES)


def harmonize_listings(
    pages: DataFrame, cars: DataFrame, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Combine both sources into a single DataFrame ready for modelling."""
    return fill_missing_values(
        union_aligned_sources(
            *align_sources(parse_listings(pages, CRAWLED_SOURCE_COLUMNS), cars, as_of)
        )
    )


def harmonize_scoring_rows(cars: DataFrame) -> DataFrame:
    """Transform the scoring set as in ``harmonize_listings``. This is stateless, so it also works on streams."""
    return fill_missing_values(
        with_text_features(rows_to_score(cars)).selectExpr(*KEY_COLUMNS, *FEATURES)
    )
