"""DuckDB SQL equivalents of the listing jobs, run against a view named ``offer_pages``."""

from tablecraft.plans.listings.offers import LISTING_COLUMNS

_JSON_TYPES = {
    "VARCHAR": "'VARCHAR'",
    "BOOLEAN": "'BOOLEAN'",
    "INT": "'BIGINT', 'UBIGINT'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}
WHITE_SPACE = r"\s\v\x{85}\pZ"


def _json_value_sql(
    path: str, data_type: str = "VARCHAR", json_column: str = "offer"
) -> str:
    type_check = f"json_type({json_column}, '$.{path}') IN ({_JSON_TYPES[data_type]})"
    return f"CASE WHEN {type_check} THEN try_cast({json_column} ->> '$.{path}' AS {data_type}) END"


def _json_object_sql(path: str) -> str:
    """Build a SQL expression that serializes a flat JSON object as a compact string with sorted keys."""
    member = f"to_json(k)::VARCHAR || ':' || (offer -> ('$.{path}.\"' || k || '\"'))::VARCHAR"
    members = (
        f"list_transform(list_sort(json_keys(offer, '$.{path}')), lambda k: {member})"
    )
    serialized = f"'{{' || coalesce(array_to_string({members}, ','), '') || '}}'"
    return f"CASE WHEN json_type(offer, '$.{path}') = 'OBJECT' THEN {serialized} END"


_READABLE_PAGES_CTE = """
checked_pages AS (
    SELECT *, CASE WHEN json_valid(body_json) THEN body_json::JSON END AS body,
           coalesce(json_type(body, '$.offers') = 'ARRAY', false) AS is_readable
    FROM offer_pages
)"""

LISTINGS_CTE = f"""{_READABLE_PAGES_CTE},
offers AS (
    SELECT page_id, fetched_at, generate_subscripts(found, 1)::INT AS offer_pos, unnest(found) AS offer
    FROM (SELECT *, json_extract(body, '$.offers[*]') AS found FROM checked_pages WHERE is_readable)
),
listings AS (
    SELECT page_id, offer_pos, fetched_at, {_json_value_sql("id")} AS offer_id,
           {_json_value_sql("vehicle_info.configuration.human_name")} AS body_type,
           {_json_value_sql("vehicle_info.mark_info.code")} AS brand,
           {_json_value_sql("vehicle_info.mark_info.name")} AS brand_name,
           {_json_value_sql("color_hex")} AS color,
           {_json_value_sql("description")} AS description,
           {_json_value_sql("vehicle_info.tech_param.power", "INT")} AS engine_power,
           {_json_value_sql("state.mileage", "BIGINT")} AS mileage,
           {_json_value_sql("vehicle_info.super_gen.year_from", "INT")} AS model_date,
           {_json_value_sql("vehicle_info.model_info.code")} AS model_name,
           {_json_value_sql("vehicle_info.tech_param.human_name")} AS trim_name,
           {_json_value_sql("vehicle_info.configuration.doors_count", "INT")} AS number_of_doors,
           {_json_value_sql("price_info.currency")} AS price_currency,
           {_json_value_sql("price_info.RUR", "DOUBLE")} AS price,
           {_json_value_sql("documents.year", "INT")} AS production_date,
           {_json_value_sql("vehicle_info.tech_param.transmission")} AS vehicle_transmission,
           {_json_value_sql("vehicle_info.vendor")} AS vendor,
           {_json_value_sql("documents.owners_number", "INT")} AS owners,
           CASE WHEN json_type(offer, '$.documents.purchase_date') = 'OBJECT' THEN struct_pack(
               year := {_json_value_sql("documents.purchase_date.year", "INT")},
               month := {_json_value_sql("documents.purchase_date.month", "INT")}) END AS ownership,
           {_json_value_sql("documents.pts")} AS title_doc,
           {_json_value_sql("documents.custom_cleared", "BOOLEAN")} AS customs,
           {_json_value_sql("vehicle_info.steering_wheel")} AS wheel,
           {_json_value_sql("additional_info.hidden", "BOOLEAN")} AS hidden,
           {_json_object_sql("vehicle_info.configuration")} AS complectation_dict,
           {_json_object_sql("vehicle_info.equipment")} AS equipment_dict,
           {_json_object_sql("vehicle_info.model_info")} AS model_info,
           {_json_object_sql("vehicle_info.super_gen")} AS super_gen,
           regexp_extract_all(trim_name, '[^{WHITE_SPACE}]+')[1] AS engine_displacement,
           regexp_extract_all({_json_value_sql("lk_summary")}, '[^{WHITE_SPACE}]+')[-1] AS fuel_type,
           string_split({_json_value_sql("lk_summary")}, ', ')[-2] AS drive,
           {_json_value_sql("vehicle_info.configuration.body_type")} || ' ' || vehicle_transmission || ' '
               || engine_displacement AS vehicle_configuration,
           NULL::VARCHAR AS car_url, NULL::VARCHAR AS parsing_unixtime,
           NULL::VARCHAR AS sell_id, NULL::VARCHAR AS car_condition
    FROM offers
)"""

LISTING_TABLE = f"WITH {LISTINGS_CTE} SELECT page_id, offer_pos, {', '.join(LISTING_COLUMNS)} FROM listings"

LISTINGS_WITH_FETCH_TIMES = f"""
WITH {LISTINGS_CTE}
SELECT page_id, offer_pos, fetched_at, brand, model_name, trim_name, color, production_date, mileage, hidden, price
FROM listings"""

CURRENT_OFFERS = f"""
WITH {LISTINGS_CTE}
SELECT offer_id, page_id, brand, price, hidden, count(*) OVER same AS sightings,
       min(fetched_at) OVER same AS first_seen, max(fetched_at) OVER same AS last_seen
FROM listings WHERE offer_id IS NOT NULL
WINDOW same AS (PARTITION BY offer_id)
QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY fetched_at DESC, page_id DESC, offer_pos DESC) = 1"""

CRAWL_COVERAGE = f"""
WITH {_READABLE_PAGES_CTE},
marked AS (
    SELECT *, is_readable AND row_number() OVER (
        PARTITION BY mark_code, search_id, page_no, is_readable ORDER BY fetched_at DESC, page_id DESC) = 1 AS kept
    FROM checked_pages
),
searches AS (
    SELECT mark_code, count(*) AS stored, count(*) FILTER (NOT is_readable) AS bad,
           coalesce(sum(json_array_length(body, '$.offers')) FILTER (kept), 0) AS got,
           coalesce(max({_json_value_sql("pagination.total_offers_count", "BIGINT", "body")}) FILTER (kept), 0) AS promised
    FROM marked GROUP BY mark_code, search_id
)
SELECT mark_code, count(*) AS searches, sum(stored)::BIGINT AS stored_pages, sum(bad)::BIGINT AS bad_pages,
       sum(got)::BIGINT AS received, sum(promised)::BIGINT AS announced, received / nullif(announced, 0) AS coverage
FROM searches GROUP BY mark_code"""

CAR_BRAND_CATALOG = f"""
WITH {LISTINGS_CTE},
brands AS (
    SELECT regexp_replace(upper(brand_name), '[ -]', '_', 'g') AS brand, count(*) AS listings,
           count(*) FILTER (vendor = 'DOMESTIC') > 0 AS is_domestic, count(*) >= 300 AND NOT is_domestic AS kept
    FROM listings WHERE brand_name IS NOT NULL GROUP BY 1
)
SELECT *, (sum(IF(kept, listings, 0)) OVER ())::BIGINT AS kept_listings FROM brands"""
