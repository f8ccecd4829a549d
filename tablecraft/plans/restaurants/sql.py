"""DuckDB SQL equivalents of the restaurant outputs, run against views named after the input tables."""

from tablecraft.plans.restaurants import feature_table

LEXICON_CTE = """
listed_words AS (
    SELECT list_name, trim(line_text, ' ' || chr(9) || chr(10) || chr(13)) AS word, count(*) AS copies
    FROM lexicon_lines WHERE word != '' AND NOT starts_with(word, ';') GROUP BY ALL
)"""

VENUES_CTE = """
venues AS (
    SELECT *, count(*) OVER (PARTITION BY id_ta, is_train) AS copies
    FROM (
        SELECT row_id, nullif(restaurant_id, '') AS restaurant_id, nullif(id_ta, '') AS id_ta,
               nullif(city, '') AS city, nullif(cuisine_style, '') AS cuisine_style,
               IF(isnan(ranking), NULL, ranking) AS ranking, nullif(price_range, '') AS price_range, review_count,
               nullif(reviews, '') AS reviews, IF(is_train = 0, 0, IF(isnan(rating), NULL, rating)) AS rating, is_train
        FROM restaurants
    )
    QUALIFY row_id = min(row_id) OVER (PARTITION BY id_ta, is_train)
)"""

_PLACES_CTE = """
places AS (
    SELECT city_ascii AS city, country, coalesce(capital = 'primary', false)::INT AS city_is_the_capital,
           try_cast(trunc(population) AS BIGINT) AS population_city,
           IF(isnan(tourists), NULL, tourists) AS count_city_tourists, local_cuisines
    FROM gazetteer QUALIFY row_id = min(row_id) OVER (PARTITION BY city_ascii)
)"""


def _build_feature_ctes(source: str, condition: str = "true") -> str:
    """Build the CTEs ending in ``features``, which computes all features for rows matching ``condition``."""
    return rf"""{_PLACES_CTE}, {LEXICON_CTE},
parsed AS (
    SELECT *,
           CASE WHEN starts_with(cuisine_style, '[')
                THEN nullif(list_filter(regexp_extract_all(cuisine_style, '''([^'']*)''', 1), lambda c: c != ''), [])
                WHEN cuisine_style NOT IN ('', 'nan', 'empty') THEN [cuisine_style] END AS cuisines,
           list_position(['$', '$$ - $$$', '$$$$'], price_range) AS given_level,
           coalesce(given_level, 2) AS price_level,
           list_filter(regexp_extract_all(lower(coalesce(reviews, '')), '[a-z]{{3,}}'),
                       lambda w: w NOT IN ('and', 'for', 'the')) AS words,
           regexp_extract(reviews, '\[''(\d\d/\d\d/\d\d\d\d)', 1) AS opening,
           regexp_extract(reviews, '(\d\d/\d\d/\d\d\d\d)''\]', 1) AS closing,
           try_strptime(opening, '%m/%d/%Y')::DATE AS opening_day,
           try_strptime(closing, '%m/%d/%Y')::DATE AS closing_day
    FROM (
        SELECT * REPLACE (IF(city = 'Oporto', 'Porto', city) AS city, IF(isnan(ranking), NULL, ranking) AS ranking)
        FROM {source}
    ) LEFT JOIN places USING (city)
    WHERE {condition}
),
cuisine_counts AS (
    SELECT cuisine, count(*) AS occurrences, row_number() OVER by_count AS place,
           sum(count(*)) OVER () + (SELECT count(*) FROM parsed WHERE cuisines IS NULL) AS total,
           (sum(count(*)) OVER by_count - count(*)) * 100 AS before_percent,
           (sum(count(*)) OVER () - sum(count(*)) OVER by_count) * 100 AS after_percent
    FROM (SELECT unnest(cuisines) AS cuisine FROM parsed) GROUP BY cuisine
    WINDOW by_count AS (ORDER BY count(*) DESC, cuisine)
),
rarity AS (
    SELECT row_id, bool_or(before_percent < 30 * total) AS rife, bool_or(after_percent < 2 * total) AS rare
    FROM (SELECT row_id, unnest(cuisines) AS cuisine FROM parsed) JOIN cuisine_counts USING (cuisine) GROUP BY row_id
),
sentiment AS (
    SELECT row_id, count(*) FILTER (list_name = 'positive') AS positive,
           count(*) FILTER (list_name = 'negative') AS negative
    FROM (SELECT DISTINCT row_id, unnest(words) AS word FROM parsed) JOIN listed_words USING (word) GROUP BY row_id
),
city_stats AS (
    SELECT city, count(*) AS count_in_city, min(ranking) AS low, max(ranking) AS high, count(ranking) AS ranked,
           avg(ranking) AS mean_ranking_on_city, stddev_pop(ranking) AS deviation, avg(price_level) AS mean_level,
           coalesce((mean_level - min(mean_level) OVER ())
                    / nullif(max(mean_level) OVER () - min(mean_level) OVER (), 0), 0) AS price_in_city
    FROM parsed WHERE city IS NOT NULL GROUP BY city
),
features AS (
    SELECT *,
           nullif(count(restaurant_id) OVER (PARTITION BY restaurant_id), 0) AS count_in_chain,
           (cuisines IS NULL)::INT AS empty_cuisine_style,
           coalesce(len(cuisines), median(len(cuisines)) OVER ())::DOUBLE AS count_cuisine_style,
           IF(cuisines IS NULL, -1, dense_rank() OVER (ORDER BY cuisines IS NULL, cuisine_style) - 1)
               AS code_cuisine_style,
           coalesce(rife, false)::INT AS rife_cuisine_style, coalesce(rare, false)::INT AS rare_cuisine_style,
           IF(country IS NULL, -1, dense_rank() OVER (ORDER BY country NULLS LAST) - 1)::INT AS code_country,
           coalesce(list_has_any(cuisines, local_cuisines), false)::INT AS local_cuisine,
           ranking - mean_ranking_on_city AS d,
           IF(low = high, ranking * 0, (ranking - low) / (high - low)) AS total_ranking,
           IF(low = high, ranking * 0, d / deviation) AS standard_ranking,
           d / nullif(population_city / 1000, 0) AS norm_ranking_on_population,
           d / nullif(count_city_tourists / nullif(population_city, 0), 0) AS norm_ranking_on_tourists,
           d / nullif(high, 0) AS norm_ranking_on_max_rank, d / nullif(ranked, 0) AS norm_ranking_on_restaurant,
           ['low', 'medium', 'high'][given_level] AS price_label, (price_range IS NULL)::INT AS empty_price_range,
           len(words)::INT AS count_review_words, (coalesce(reviews, '[[], []]') = '[[], []]')::INT AS empty_review,
           coalesce(positive, 0)::INT AS count_pos_words,
           coalesce(negative, 0)::INT - list_contains(words, 'not')::INT AS count_neg_words,
           CASE WHEN empty_review = 1 THEN 0 WHEN opening = closing THEN 1 ELSE 2 END AS review_date_count,
           abs(opening_day - closing_day)::INT AS review_date_delta,
           (max(closing_day) OVER () - closing_day + 1)::INT AS review_recency,
           (SELECT coalesce(list(cuisine ORDER BY place), []) FROM cuisine_counts) AS vocabulary
    FROM parsed LEFT JOIN city_stats USING (city) LEFT JOIN rarity USING (row_id) LEFT JOIN sentiment USING (row_id)
)"""


_ALL_FEATURES_CTE = _build_feature_ctes("restaurants")
_HAS_TOURIST_COUNT = "count_city_tourists IS NOT NULL"
_INDICATORS_EXPR = "list_transform(vocabulary, lambda c: coalesce(list_contains(cuisines, c), false)::INT)"


def _select_features_sql(*columns: str) -> str:
    return f"WITH {_ALL_FEATURES_CTE} SELECT row_id, {', '.join(columns)} FROM features"


def _chain_class_sql(size: str) -> str:
    return f"CASE WHEN {size} = 1 THEN 'single' WHEN {size} < 5 THEN 'several' WHEN {size} >= 5 THEN 'many' END"


def _percent_sql(numerator: str, denominator: str) -> str:
    return f"round_even(1000 * {numerator} / nullif({denominator}, 0), 0) / 10"


def _min_max_scale_sql(name: str) -> str:
    min_expr = f"min({name}) OVER ()"
    max_expr = f"max({name}) OVER ()"
    return f"IF({min_expr} = {max_expr}, {name} * 0, ({name} - {min_expr}) / ({max_expr} - {min_expr}))::DOUBLE AS {name}"


RESTAURANT_CHAIN_FEATURES = _select_features_sql(
    "count_in_chain",
    f"{_chain_class_sql('count_in_chain')} AS chain_class",
    "count_in_city",
)
RESTAURANT_CUISINE_FEATURES = _select_features_sql(
    "cuisines", *feature_table.CUISINE_FEATURES
)
RESTAURANT_CUISINE_RARITY = _select_features_sql(*feature_table.RARITY_FEATURES)
RESTAURANT_CUISINE_INDICATORS = _select_features_sql(
    f"{_INDICATORS_EXPR} AS cuisine_indicators"
)
RESTAURANT_RANKING_FEATURES = _select_features_sql(
    "mean_ranking_on_city", *feature_table.RANKING_FEATURES
)
RESTAURANT_PRICE_FEATURES = _select_features_sql(
    "price_level", "price_label", "empty_price_range", "price_in_city"
)
RESTAURANT_REVIEW_SENTIMENT = _select_features_sql(*feature_table.SENTIMENT_FEATURES)
RESTAURANT_REVIEW_DATES = _select_features_sql(*feature_table.DATE_FEATURES)

RESTAURANT_CHAIN_SIZES = f"""
SELECT chain_size, {_chain_class_sql("chain_size")} AS chain_class, count(*) AS chains
FROM (SELECT count(*) AS chain_size FROM restaurants WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id)
GROUP BY chain_size"""

RESTAURANT_CUISINE_COUNTS = f"""
WITH {_ALL_FEATURES_CTE}
SELECT cuisine, occurrences, place, {_percent_sql("occurrences", "total")} AS percent_of_total,
       before_percent < 30 * total AS is_common, after_percent < 2 * total AS is_rare
FROM cuisine_counts"""

RESTAURANT_CITY_FEATURES = f"""
WITH {_build_feature_ctes("restaurants", _HAS_TOURIST_COUNT)}
SELECT row_id, city, country, code_country, city_is_the_capital, population_city, count_city_tourists, local_cuisine
FROM features"""

RESTAURANT_CITY_PRICE_LEVELS = f"""
WITH {_ALL_FEATURES_CTE}
SELECT city, count_in_city AS restaurants, mean_level AS mean_price_level, price_in_city,
       rank() OVER (ORDER BY mean_level DESC)::INT AS price_place,
       row_number() OVER (ORDER BY count_in_city DESC, city)::INT AS size_place
FROM city_stats"""

RESTAURANT_PRICE_FILL_REPORT = f"""
WITH {_ALL_FEATURES_CTE},
levels AS (
    SELECT CASE WHEN given_level IS NOT NULL THEN 'given' WHEN price_range IS NULL THEN 'missing'
                ELSE 'unknown' END AS origin, price_level
    FROM parsed WHERE is_train = 1
)
SELECT DISTINCT origin, price_level, count(*) OVER (PARTITION BY origin, price_level) AS restaurants,
       {_percent_sql("count(*) OVER (PARTITION BY origin, price_level)", "count(*) OVER ()")} AS percent_of_rows,
       min(price_level) OVER () AS min_level, max(price_level) OVER () AS max_level,
       avg(price_level) OVER () AS mean_level, median(price_level) OVER () AS median_level
FROM levels"""

RESTAURANT_ITEMS = f"""
WITH {_ALL_FEATURES_CTE}
SELECT row_id, is_train, IF(isfinite(rating), rating, NULL) AS rating,
       list_distinct([('cuisine', c) FOR c IN coalesce(cuisines, [])] || [('word', w) FOR w IN words]) AS items
FROM parsed"""

RESTAURANT_REVIEW_VOCABULARY = f"""
WITH {_ALL_FEATURES_CTE}
SELECT token, count(*) AS occurrences, row_number() OVER by_count AS place,
       (sum(count(*)) OVER by_count - count(*))::BIGINT AS occurrences_before,
       occurrences_before * 100 < 30 * sum(count(*)) OVER () AS in_head,
       (sum(count(*)) OVER () - sum(count(*)) OVER by_count) * 100 < 2 * sum(count(*)) OVER () AS in_tail
FROM (SELECT unnest(words) AS token FROM parsed) GROUP BY token
WINDOW by_count AS (ORDER BY count(*) DESC, token)"""

_COLUMN_TYPES = {
    "row_id": "bigint",
    **dict.fromkeys(
        ["restaurant_id", "id_ta", "city", "cuisine_style", "price_range", "reviews"],
        "string",
    ),
    **dict.fromkeys(["ranking", "rating"], "double"),
    **dict.fromkeys(["review_count", "is_train"], "int"),
}
RESTAURANT_COLUMN_PROFILE = """
WITH cells AS (
    SELECT * REPLACE (IF(isnan(ranking), NULL, ranking) AS ranking, IF(isnan(rating), NULL, rating) AS rating)
    FROM restaurants
)
""" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS total_rows,
       count(*) - count({name}) AS null_rows, count({name}) AS filled_rows,
       {_percent_sql(f"count({name})", "count(*)")} AS fill_percent, count(DISTINCT {name}) AS distinct_values,
       coalesce(list({name}::VARCHAR ORDER BY row_id)[:3], []) AS examples
FROM cells""" for name, data_type in _COLUMN_TYPES.items()
)

RESTAURANT_LINEAR_LOG_SUMMARY = " UNION ALL ".join(
    f"""
SELECT '{feature}' AS feature, '{scale}' AS scale_name, count(*) FILTER (x IS NULL) AS null_rows,
       count(*) FILTER (x = 0) AS zero_rows, count(y) AS used_rows, min(y) AS min_value, max(y) AS max_value,
       avg(y) AS mean_value, median(y) AS median_value
FROM (
    SELECT IF(isnan({feature}::DOUBLE), NULL, {feature}::DOUBLE) AS x, CASE WHEN x != 0 {value} END AS y
    FROM restaurants WHERE is_train = 1
)"""
    for feature in ("ranking", "review_count")
    for scale, value in {"linear": "THEN x", "log": "AND x > -1 THEN ln(1 + x)"}.items()
)

RESTAURANT_OUTLIER_REPORT = """
WITH cells AS (
    SELECT row_id, unnest(['ranking', 'review_count']) AS feature,
           unnest([IF(isnan(ranking), NULL, ranking), review_count]) AS x
    FROM (SELECT 1 AS is_train) LEFT JOIN restaurants USING (is_train)
),
scaled AS (
    SELECT row_id, feature, unnest(['linear', 'log']) AS scale_name, unnest([x, ln(1 + x - lift)]) AS x
    FROM (SELECT *, least(floor(min(x) OVER (PARTITION BY feature)), 0) AS lift FROM cells)
),
fences AS (
    SELECT feature, scale_name, count(row_id) - count(x) AS null_rows,
           quantile_cont(x, 0.25) AS q1, median(x) AS median_value, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM scaled GROUP BY feature, scale_name
)
SELECT fences.*, count(*) FILTER (x < low_fence) AS rows_below, count(*) FILTER (x > high_fence) AS rows_above
FROM scaled JOIN fences USING (feature, scale_name) GROUP BY ALL"""

RESTAURANT_TOP_CITY_HISTOGRAMS = f"""
WITH {_ALL_FEATURES_CTE},
chosen AS (
    SELECT city, ranking, min(ranking) OVER (PARTITION BY city) AS low, max(ranking) OVER (PARTITION BY city) AS high
    FROM parsed
    WHERE is_train = 1 AND ranking IS NOT NULL
      AND city IN (SELECT city FROM city_stats ORDER BY count_in_city DESC, city LIMIT 10)
)
SELECT city, IF(low = high, 1, least(floor(200 * (ranking - low) / (high - low)) + 1, 200))::INT AS bin_no,
       low + (bin_no - 1) * (high - low) / 200 AS bin_start, count(*) AS restaurants
FROM chosen GROUP BY ALL"""

RESTAURANT_FEATURE_TABLE = f"""
WITH {VENUES_CTE}, {_build_feature_ctes("venues", _HAS_TOURIST_COUNT)}
SELECT row_id, is_train, rating, {", ".join(map(_min_max_scale_sql, feature_table.FEATURES))}, {_INDICATORS_EXPR} AS cuisine_indicators
FROM features"""

RESTAURANT_FEATURE_CORRELATIONS = f"""
WITH cells AS (
    FROM (
        SELECT * EXCLUDE (is_train, cuisine_indicators)
        FROM (SELECT 1 AS is_train) LEFT JOIN ({RESTAURANT_FEATURE_TABLE}) USING (is_train)
    )
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS pair_rows,
       nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM cells a JOIN cells b ON a.row_id IS NOT DISTINCT FROM b.row_id AND a.feature <= b.feature GROUP BY ALL"""
