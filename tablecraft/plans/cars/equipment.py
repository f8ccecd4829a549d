"""Equipment features for both listing sources, parsed from a JSON object of booleans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    isnull,
    lit,
    nullif,
    sort_array,
)

from tablecraft.functions.columns import flag
from tablecraft.functions.json_fields import (
    extract_json_path,
    true_keys,
    with_parsed_json,
)
from tablecraft.models.item_weights import ItemWeights
from tablecraft.operators.encoding import fit_label_encoder
from tablecraft.plans.cars.harmonize import KEY_COLUMNS

PREMIUM_INPUT_COLUMNS = (
    "brand",
    "model_name",
    "production_date",
    "equipment_dict",
    "hidden",
    "price",
)


def extract_equipment_lists(
    df: DataFrame, keep_columns: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Return ``keep_columns``, a sorted ``equipment`` array from ``equipment_dict``, and a missing-value flag."""
    parsed_df = with_parsed_json(df, "equipment_dict", "document").select(
        *keep_columns,
        extract_json_path("document", data_type="map<string,variant>").alias("members"),
    )
    items = coalesce(true_keys("members"), array())
    return parsed_df.select(
        *keep_columns,
        items.alias("equipment"),
        flag(isnull("members")).alias("empty_equipment"),
    )


def with_item_codes(equipment_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Label-encode the materialised output of ``extract_equipment_lists``.

    Return the rows with ``equipment_count`` and ``item_codes`` added, and the ``item`` to ``code`` lookup table.
    """
    exploded_df = equipment_df.select(
        *KEY_COLUMNS, "empty_equipment", explode_outer("equipment").alias("item")
    )
    encoder = fit_label_encoder(exploded_df, ["item"])
    # Codes are assigned in item sort order, so the two sorted arrays stay aligned.
    encoded_df = (
        encoder.encode(exploded_df, "code")
        .groupBy(*KEY_COLUMNS)
        .agg(
            sort_array(collect_list("item")).alias("equipment"),
            count("item").cast("int").alias("equipment_count"),
            F.max("empty_equipment").alias("empty_equipment"),
            sort_array(collect_list(nullif("code", lit(encoder.fallback)))).alias(
                "item_codes"
            ),
        )
    )
    return encoded_df, encoder.table.selectExpr("value AS item", "code")


def estimate_price_premiums(offers: DataFrame, penalty: float) -> DataFrame:
    """Return each equipment ``item`` with its ``listings`` count and ``premium``, using visible, priced offers.

    Log price is regressed on equipment indicators, controlling for brand, model and year so that an item
    gets no credit for being common in expensive cars. ``offers`` must contain ``KEY_COLUMNS`` and
    ``PREMIUM_INPUT_COLUMNS``.
    """
    equipment_df = extract_equipment_lists(
        offers.filter("NOT hidden AND price > 0"), offers.columns
    )
    controls_sql = "array(to_json(struct(brand)), to_json(struct(brand, model_name)), to_json(struct(production_date)))"
    items_sql = (
        f"concat(transform(equipment, item -> '+' || item), {controls_sql}) AS items"
    )
    weights = ItemWeights.fit(
        equipment_df.selectExpr(items_sql, "ln(price) AS log_price"),
        "items",
        "log_price",
        penalty,
    ).table
    equipment_weights = weights.filter(col("item").startswith("+"))
    return equipment_weights.selectExpr(
        "substr(item, 2) AS item", "rows AS listings", "expm1(weight) AS premium"
    )
