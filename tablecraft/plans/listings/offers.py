"""Flatten pages of nested JSON offers into listing rows, for batch or streaming DataFrames."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, struct, when

from tablecraft.functions.json_fields import (
    JsonField,
    JsonSchema,
    extract_json_path,
    with_parsed_json,
)
from tablecraft.functions.text import first_word, last_word, part_at

# Offer schema: the JSON path and required type of each field.
OFFER_FIELDS = {
    "offer_id": JsonField("id"),
    "color": JsonField("color_hex"),
    "description": JsonField("description"),
    "summary": JsonField("lk_summary"),
    "hidden": JsonField("additional_info.hidden", "boolean"),
    "mileage": JsonField("state.mileage", "bigint"),
    "price_currency": JsonField("price_info.currency"),
    "price": JsonField("price_info.RUR", "double"),
    "production_date": JsonField("documents.year", "int"),
    "owners": JsonField("documents.owners_number", "int"),
    "title_doc": JsonField("documents.pts"),
    "customs": JsonField("documents.custom_cleared", "boolean"),
    "purchase_date": JsonField("documents.purchase_date", "object"),
    "purchase_year": JsonField("documents.purchase_date.year", "int"),
    "purchase_month": JsonField("documents.purchase_date.month", "int"),
    "brand": JsonField("vehicle_info.mark_info.code"),
    "brand_name": JsonField("vehicle_info.mark_info.name"),
    "model_info": JsonField("vehicle_info.model_info", "object"),
    "model_name": JsonField("vehicle_info.model_info.code"),
    "vendor": JsonField("vehicle_info.vendor"),
    "wheel": JsonField("vehicle_info.steering_wheel"),
    "super_gen": JsonField("vehicle_info.super_gen", "object"),
    "model_date": JsonField("vehicle_info.super_gen.year_from", "int"),
    "complectation_dict": JsonField("vehicle_info.configuration", "object"),
    "body_type": JsonField("vehicle_info.configuration.human_name"),
    "body_code": JsonField("vehicle_info.configuration.body_type"),
    "number_of_doors": JsonField("vehicle_info.configuration.doors_count", "int"),
    "trim_name": JsonField("vehicle_info.tech_param.human_name"),
    "engine_power": JsonField("vehicle_info.tech_param.power", "int"),
    "vehicle_transmission": JsonField("vehicle_info.tech_param.transmission"),
    "equipment_dict": JsonField("vehicle_info.equipment", "object"),
}

# Columns of the listing table, in output order.
LISTING_COLUMNS = (
    "body_type",
    "brand",
    "car_url",
    "color",
    "complectation_dict",
    "description",
    "engine_displacement",
    "engine_power",
    "equipment_dict",
    "fuel_type",
    "mileage",
    "model_date",
    "model_info",
    "model_name",
    "trim_name",
    "number_of_doors",
    "parsing_unixtime",
    "price_currency",
    "production_date",
    "sell_id",
    "super_gen",
    "vehicle_configuration",
    "vehicle_transmission",
    "vendor",
    "owners",
    "ownership",
    "title_doc",
    "drive",
    "wheel",
    "car_condition",
    "customs",
    "hidden",
    "price",
)
# Listing columns populated only by other sources; always null for parsed offers.
PLACEHOLDER_COLUMNS = ("car_url", "parsing_unixtime", "sell_id", "car_condition")

KIND = "kind"
LISTING = "listing"
UNREADABLE_PAGE = "unreadable_page"


class DerivedColumn(NamedTuple):
    """A column computed from offer fields, whose names are passed to ``compute``."""

    fields: tuple[str, ...]
    compute: Callable[..., Column]


def _build_configuration(body_code: str, transmission: str, trim_name: str) -> Column:
    return concat(body_code, lit(" "), transmission, lit(" "), first_word(trim_name))


def _build_ownership(purchase_date: str, year: str, month: str) -> Column:
    return when(
        col(purchase_date).isNotNull(),
        struct(col(year).alias("year"), col(month).alias("month")),
    )


DERIVED_COLUMNS = {
    "engine_displacement": DerivedColumn(("trim_name",), first_word),
    "fuel_type": DerivedColumn(("summary",), last_word),
    "drive": DerivedColumn(("summary",), lambda summary: part_at(summary, ", ", -2)),
    "vehicle_configuration": DerivedColumn(
        ("body_code", "vehicle_transmission", "trim_name"), _build_configuration
    ),
    "ownership": DerivedColumn(
        ("purchase_date", "purchase_year", "purchase_month"), _build_ownership
    ),
    **dict.fromkeys(
        PLACEHOLDER_COLUMNS, DerivedColumn((), lambda: expr("string(NULL)"))
    ),
}


def parse_listings(
    pages_df: DataFrame,
    columns: Sequence[str] = LISTING_COLUMNS,
    page_columns: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Return one row per offer with its 1-based ``offer_pos``, including duplicates and hidden offers.

    ``columns`` may name any offer field or derived column; only the required fields are extracted from
    the JSON. Pages with invalid JSON or no ``offers`` array produce no rows.
    """
    return (
        _explode_pages(pages_df, columns, page_columns)
        .filter("offer_pos IS NOT NULL")
        .drop("is_readable")
    )


def parse_listings_with_rejects(
    pages_df: DataFrame, page_columns: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Return all listings plus one row with null offer columns per unreadable page, distinguished by ``KIND``."""
    kind = when(col("offer_pos").isNotNull(), LISTING).when(
        ~col("is_readable"), UNREADABLE_PAGE
    )
    parsed_df = _explode_pages(pages_df, LISTING_COLUMNS, page_columns).withColumn(
        KIND, kind
    )
    return parsed_df.filter(col(KIND).isNotNull()).drop("is_readable")


def filter_by_kind(kind: str, parsed_df: DataFrame) -> DataFrame:
    """Filter the output of ``parse_listings_with_rejects`` to one kind and drop the ``KIND`` column."""
    return parsed_df.filter(col(KIND) == kind).drop(KIND)


def _explode_pages(
    pages_df: DataFrame, columns: Sequence[str], page_columns: Sequence[str]
) -> DataFrame:
    """Explode pages into one row per offer; a page with no offers yields one row with a null ``offer_pos``.

    The outer explode also keeps Spark from inferring a filter that would parse every page two more times.
    """
    derived_columns = {
        name: DERIVED_COLUMNS[name] for name in columns if name in DERIVED_COLUMNS
    }
    required_fields = [
        field
        for name in columns
        for field in (
            derived_columns[name].fields if name in derived_columns else [name]
        )
    ]
    schema = JsonSchema({name: OFFER_FIELDS[name] for name in required_fields})
    return (
        with_parsed_json(pages_df, "body_json", "page")
        .select(
            *page_columns,
            extract_json_path("page", "offers", f"array<{schema.data_type()}>").alias(
                "offers"
            ),
        )
        .selectExpr(
            *page_columns,
            "offers IS NOT NULL AS is_readable",
            "posexplode_outer(offers) AS (index, offer)",
        )
        .select(
            *page_columns,
            "is_readable",
            (col("index") + 1).alias("offer_pos"),
            *schema.columns("offer"),
        )
        .withColumns(
            {name: spec.compute(*spec.fields) for name, spec in derived_columns.items()}
        )
        .selectExpr(*page_columns, "offer_pos", *columns, "is_readable")
    )
