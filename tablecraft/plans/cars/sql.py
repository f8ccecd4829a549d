"""DuckDB SQL equivalents of the car jobs, run against the ``offer_pages`` and ``cars_to_score`` views."""

from collections.abc import Sequence

from tablecraft.plans.cars.harmonize import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
)
from tablecraft.plans.cars.vocabulary import (
    DISPLAY_LABELS,
    PRIVATE_SELLER_KEYWORDS,
    SHOWROOM_KEYWORDS,
)
from tablecraft.plans.listings.sql import LISTINGS_CTE, WHITE_SPACE


def _display_label_sql(name: str) -> str:
    cases = " ".join(
        f"WHEN {code!r} THEN '{label}'" for code, label in DISPLAY_LABELS[name].items()
    )
    return f"CASE {name} {cases} END AS {name}"


def _contains_any_sql(keywords: Sequence[str]) -> str:
    return " OR ".join(f"contains(lowered, '{keyword}')" for keyword in keywords)


def _extract_duration_sql(unit_pattern: str) -> str:
    return f"coalesce(try_cast(regexp_extract(ownership, '([0-9]+)[{WHITE_SPACE}]+({unit_pattern})', 1) AS INT), 0)"


def _min_max_scale_sql(name: str) -> str:
    min_sql = f"min({name}) OVER ()"
    max_sql = f"max({name}) OVER ()"
    return f"IF({min_sql} = {max_sql}, {name} * 0, ({name} - {min_sql}) / ({max_sql} - {min_sql}))::DOUBLE"


def _label_encode_sql(name: str) -> str:
    return f"IF({name} IS NULL, -1, dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1)::INT AS {name}"


_RECODED_COLUMNS = ", ".join(map(_display_label_sql, DISPLAY_LABELS))

_BOTH_SOURCES_CTE = rf"""{LISTINGS_CTE},
to_score AS (
    SELECT * EXCLUDE (sell_id, parsing_unixtime, ownership) REPLACE (
               replace(lower(body_type), '.', '') AS body_type,
               try_cast(regexp_extract(engine_power, '^[0-9]+') AS INT) AS engine_power),
           sell_id AS source_id, 0 AS offer_pos, 0 AS is_train,
           12 * {_extract_duration_sql("год|лет")} + {_extract_duration_sql("месяц")} AS ownership_months
    FROM cars_to_score
),
body_types AS (SELECT body_type AS term, min(source_id) AS priority FROM to_score WHERE body_type != '' GROUP BY 1),
crawled AS (
    SELECT * EXCLUDE (sell_id, parsing_unixtime, ownership) REPLACE ({_RECODED_COLUMNS},
               (SELECT arg_min(term, priority) FROM body_types WHERE contains(lower(body_type), term)) AS body_type,
               coalesce(model_date, 0) AS model_date, coalesce(number_of_doors, 0) AS number_of_doors),
           page_id AS source_id, 1 AS is_train,
           IF(ownership.year > 0, (2021 - ownership.year) * 12 - coalesce(ownership.month, 0) + 1, 0)
               AS ownership_months
    FROM listings
),
both_sources AS (
    SELECT *, lower(coalesce(description, '')) AS lowered,
           try_cast(regexp_extract(trim_name, '[0-9]\.[0-9]') AS DOUBLE) AS engine,
           coalesce(contains(trim_name, 'hyb'), false)::INT AS hybrid,
           (length(lowered) < 200 OR {_contains_any_sql(PRIVATE_SELLER_KEYWORDS)})::INT AS private_seller,
           ({_contains_any_sql(SHOWROOM_KEYWORDS)})::INT AS showroom
    FROM (FROM crawled UNION ALL BY NAME FROM to_score)
)"""

_HARMONIZED_CTE = f"""{_BOTH_SOURCES_CTE},
harmonized AS (
    SELECT source_id, offer_pos, is_train, {", ".join(FEATURES)}, price
    FROM (
        SELECT * REPLACE (coalesce(owners, 'Новый') AS owners, coalesce(title_doc, 'Оригинал') AS title_doc,
                          coalesce(engine, 0) AS engine)
        FROM both_sources
    )
    WHERE is_train = 0 OR (NOT hidden AND body_type IS NOT NULL AND production_date + mileage + price IS NOT NULL)
)"""

CAR_CODE_RECODE = (
    f"WITH {LISTINGS_CTE} SELECT page_id, offer_pos, {_RECODED_COLUMNS} FROM listings"
)

CAR_BODY_TYPE_MATCH = (
    f"WITH {_BOTH_SOURCES_CTE} SELECT source_id, offer_pos, body_type FROM both_sources"
)

CAR_OWNERSHIP_MONTHS = f"WITH {_BOTH_SOURCES_CTE} SELECT source_id, offer_pos, ownership_months FROM both_sources"

CAR_TEXT_FEATURES = f"""
WITH {_BOTH_SOURCES_CTE}
SELECT source_id, offer_pos, engine, engine_power, hybrid, private_seller, showroom FROM both_sources"""

HARMONIZED_LISTINGS = f"WITH {_HARMONIZED_CTE} SELECT * FROM harmonized"

CAR_FEATURE_MATRIX = f"""
WITH {_HARMONIZED_CTE}
SELECT source_id, offer_pos, is_train, price, {", ".join(map(_label_encode_sql, CATEGORICAL_FEATURES))},
       {", ".join(f"{_min_max_scale_sql(name)} AS {name}" for name in NUMERIC_FEATURES)}
FROM harmonized"""

CAR_BRAND_COLLAPSE = f"""
WITH {LISTINGS_CTE}
SELECT IF(code IN (SELECT brand FROM cars_to_score), code, 'OTHER') AS brand,
       count(*) AS listings, count(DISTINCT code) AS source_brands
FROM (SELECT brand AS code FROM listings) GROUP BY 1"""

CAR_POLYNOMIAL_FEATURES = f"""
SELECT sell_id, [a, b, c, d, a * a, a * b, a * c, a * d, b * b, b * c, b * d, c * c, c * d, d * d] AS terms
FROM (
    SELECT sell_id, {_min_max_scale_sql("mileage")} AS a, {_min_max_scale_sql("model_date")} AS b,
           {_min_max_scale_sql("number_of_doors")} AS c, {_min_max_scale_sql("production_date")} AS d
    FROM cars_to_score
)"""

CAR_PRICE_ERROR_METRICS = f"""
WITH {_HARMONIZED_CTE}
SELECT IF(grouping(brand) = 1, 'all', 'brand') AS scope, brand, count(*) AS listings, avg(abs(miss)) AS mae,
       avg(miss ^ 2) AS mse, sqrt(mse) AS rmse, IF(min(price) < max(price), 1 - mse / var_pop(price), NULL) AS r2,
       avg(abs(miss / nullif(price, 0))) AS mape
FROM (SELECT brand, price, median(price) OVER (PARTITION BY engine) - price AS miss FROM harmonized WHERE is_train = 1)
GROUP BY ROLLUP (brand)"""


def _profile_sql(source: str) -> str:
    types_sql = f"SELECT lower(regexp_extract(typeof(min(COLUMNS(*))), '^[A-Z]+')) FROM {source}"
    counts_sql = f"SELECT count(DISTINCT COLUMNS(*)) FROM {source}"
    return f"""(
    SELECT column_name, replace(replace(type, 'varchar', 'string'), 'integer', 'int') AS {source}_type, {source}_distinct
    FROM (FROM ({types_sql}) UNPIVOT (type FOR column_name IN (COLUMNS(*))))
    JOIN (FROM ({counts_sql}) UNPIVOT ({source}_distinct FOR column_name IN (COLUMNS(*))))
    USING (column_name)
)"""


CAR_SOURCE_COMPARISON = f"""
WITH {LISTINGS_CTE},
crawled AS (
    SELECT * EXCLUDE (page_id, offer_pos, fetched_at, offer_id, brand_name, hidden,
                      car_url, sell_id, parsing_unixtime, car_condition)
    FROM listings WHERE NOT hidden
),
scored AS (SELECT * EXCLUDE (car_url, sell_id, parsing_unixtime, car_condition) FROM cars_to_score)
SELECT column_name, crawled_type, scored_type, crawled_distinct, scored_distinct,
       crawled_type IS DISTINCT FROM scored_type AS types_differ,
       coalesce(scored_distinct > 0 AND crawled_distinct > 2 * scored_distinct, false) AS many_more_values
FROM {_profile_sql("crawled")} FULL JOIN {_profile_sql("scored")} USING (column_name)"""

CAR_SELLER_MIX = f"""
WITH {_HARMONIZED_CTE}
SELECT is_train, private_seller, showroom, count(*) AS listings,
       round_even(1000 * count(*) FILTER (ownership_months = 0) / count(*), 0) / 10 AS percent_without_ownership
FROM harmonized GROUP BY ALL"""


def _target_encode_sql(name: str) -> str:
    out_of_fold_sql = f"FROM priced WHERE priced.{name} IS NOT DISTINCT FROM own.{name} AND {_OUT_OF_FOLD_CONDITION}"
    return f"((SELECT coalesce(sum(y), 0) {out_of_fold_sql}) + prior) / ((SELECT count(*) {out_of_fold_sql}) + 1) AS {name}_code"


_OUT_OF_FOLD_CONDITION = "priced.fold_no IS DISTINCT FROM own.fold_no"

CAR_CATEGORY_PRICE_CODES = f"""
WITH {_HARMONIZED_CTE},
priced AS MATERIALIZED (
    SELECT *, ln(price) AS y, ((row_number() OVER (ORDER BY source_id, offer_pos) - 1) % 5 + 1)::INT AS fold_no
    FROM harmonized WHERE is_train = 1 AND price > 0
),
folded AS (SELECT harmonized.*, fold_no FROM harmonized LEFT JOIN priced USING (source_id, offer_pos))
SELECT source_id, offer_pos, fold_no, {", ".join(map(_target_encode_sql, CATEGORICAL_FEATURES))}
FROM (SELECT *, (SELECT avg(y) FROM priced WHERE {_OUT_OF_FOLD_CONDITION}) AS prior FROM folded AS own) AS own"""
