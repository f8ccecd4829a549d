"""DuckDB SQL equivalents of the credit jobs, run against a view named ``credit_applications``."""

from collections.abc import Sequence

from tablecraft.plans.credit.columns import (
    BINARY,
    CATEGORICAL,
    DISCRETE,
    NUMERIC,
    SKEWED,
)

_COMPLETE_ROWS = """(
    FROM credit_applications WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(balance) AND NOT isnan(bureau_score)
)"""
_TRAINING_ROWS = "(SELECT 1 AS is_train) LEFT JOIN credit_applications USING (is_train)"
_QUARTILES = "quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value, quantile_cont(x, 0.75) AS q3"
_FENCES = f"{_QUARTILES}, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence"


def _unpivot_features_sql(
    features: Sequence[str], source: str = "credit_applications"
) -> str:
    values = ", ".join(
        f"IF(isnan({name}::DOUBLE), NULL, {name}::DOUBLE)" for name in features
    )
    return f"""
features AS (SELECT unnest({list(features)}) AS feature),
cells AS (SELECT *, unnest({list(features)}) AS feature, unnest([{values}]) AS x FROM {source})"""


CREDIT_DESCRIBE = f"""
WITH {_unpivot_features_sql(["education", "form_version", *NUMERIC])}
SELECT feature, count(x) AS filled_rows, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, {_QUARTILES}, max(x) AS max_value
FROM features LEFT JOIN cells USING (feature) GROUP BY feature"""

_NUMBER_ROLE = "IF(distinct_values = 2, 'binary', 'numeric')"
_ROLES = {
    **dict.fromkeys(
        [*NUMERIC, *DISCRETE, "is_train"],
        f"IF(distinct_values = 1, 'dropped', {_NUMBER_ROLE})",
    ),
    **dict.fromkeys(CATEGORICAL, "IF(distinct_values = 1, 'dropped', 'categorical')"),
    "app_date": "IF(distinct_values = 1, 'dropped', 'time')",
    "defaulted": "'target'",
    "client_id": "'counter'",
}
CREDIT_COLUMN_ROLES = """
WITH cells AS (
    SELECT * REPLACE (IF(isnan(balance), NULL, balance) AS balance,
                      IF(isnan(bureau_score), NULL, bureau_score) AS bureau_score)
    FROM credit_applications
)
""" + " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(DISTINCT {name}) AS distinct_values, {role} AS column_role FROM cells"
    for name, role in _ROLES.items()
)

_OUTLIERS_CTE = f"""{_unpivot_features_sql(NUMERIC)},
scaled AS (
    SELECT client_id, feature, unnest(['linear', 'log']) AS scale_name, unnest([x, ln(1 + x - lift)]) AS x
    FROM (SELECT *, least(floor(min(x) OVER (PARTITION BY feature)), 0) AS lift
          FROM features LEFT JOIN cells USING (feature))
),
fences AS (SELECT feature, scale_name, count(client_id) - count(x) AS null_rows, {_FENCES} FROM scaled GROUP BY 1, 2)"""

CREDIT_OUTLIER_REPORT = f"""
WITH {_OUTLIERS_CTE}
SELECT fences.*, count(*) FILTER (x < low_fence) AS rows_below, count(*) FILTER (x > high_fence) AS rows_above
FROM scaled JOIN fences USING (feature, scale_name) GROUP BY ALL"""

CREDIT_OUTLYING_ROWS = f"""
WITH {_OUTLIERS_CTE}
SELECT client_id, feature, scale_name, x AS value
FROM scaled JOIN fences USING (feature, scale_name) WHERE x NOT BETWEEN low_fence AND high_fence"""

CREDIT_BOX_STATS = f"""
WITH {_unpivot_features_sql(NUMERIC)},
grouped AS (
    SELECT unnest(['defaulted', 'education', 'region_name']) AS group_column,
           unnest([defaulted::VARCHAR, education::VARCHAR, region_name]) AS group_value, feature, x
    FROM cells WHERE x IS NOT NULL
),
fences AS (SELECT group_column, group_value, feature, {_FENCES} FROM grouped GROUP BY 1, 2, 3)
SELECT group_column, group_value, feature, count(*) AS filled_rows, q1, median_value, q3,
       min(x) FILTER (x >= low_fence) AS low_whisker, max(x) FILTER (x <= high_fence) AS high_whisker,
       count(*) FILTER (x NOT BETWEEN low_fence AND high_fence) AS outlier_rows
FROM grouped JOIN fences USING (group_column, group_value, feature) GROUP BY ALL"""

CREDIT_HISTOGRAMS = f"""
WITH {_unpivot_features_sql(NUMERIC)},
bins AS (
    SELECT feature, min(x) AS low, max(x) AS high, unnest(range(1, 9))::INT AS bin_no
    FROM cells WHERE x IS NOT NULL GROUP BY feature
)
SELECT feature, bin_no, low + (bin_no - 1) * (high - low) / 8 AS bin_start,
       count(x) FILTER (bin_no = IF(low = high, 1, least(floor(8 * (x - low) / (high - low)) + 1, 8))) AS applications
FROM bins JOIN cells USING (feature) GROUP BY ALL"""

CREDIT_FEATURE_CORRELATIONS = f"""
WITH {_unpivot_features_sql([*NUMERIC, "education", *BINARY, "defaulted"], _TRAINING_ROWS)}
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS pair_rows,
       nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM cells a JOIN cells b ON a.client_id IS NOT DISTINCT FROM b.client_id AND a.feature <= b.feature GROUP BY ALL"""

CREDIT_ANOVA_SCORES = f"""
WITH {_unpivot_features_sql(["form_version", *NUMERIC], _COMPLETE_ROWS)},
centred AS (
    SELECT feature, defaulted, x, avg(x) OVER (PARTITION BY feature) AS overall_mean,
           avg(x) OVER (PARTITION BY feature, defaulted) AS class_mean
    FROM cells
)
SELECT feature, count(x) AS used_rows,
       sum((class_mean - overall_mean) ^ 2) / nullif(count(DISTINCT defaulted) - 1, 0)
       / nullif(sum((x - class_mean) ^ 2) / nullif(count(x) - count(DISTINCT defaulted), 0), 0) AS f_score
FROM features LEFT JOIN centred USING (feature) GROUP BY feature"""

CREDIT_MUTUAL_INFORMATION = f"""
WITH cells AS (
    SELECT defaulted AS y, unnest({list(DISCRETE)}) AS feature,
           unnest([{", ".join(f"{name}::VARCHAR" for name in DISCRETE)}]) AS x
    FROM {_COMPLETE_ROWS}
),
joint AS (
    SELECT feature, x, count(*) AS n, sum(n) OVER (PARTITION BY feature) AS total,
           sum(n) OVER (PARTITION BY feature, x) AS n_x, sum(n) OVER (PARTITION BY feature, y) AS n_y
    FROM cells GROUP BY feature, x, y
)
SELECT feature, coalesce(sum(n), 0)::BIGINT AS used_rows, count(DISTINCT x) AS categories,
       sum(n / total * ln(n * total / (n_x * n_y))) AS mutual_information
FROM (SELECT unnest({list(DISCRETE)}) AS feature) LEFT JOIN joint USING (feature) GROUP BY feature"""


def _log_transform_sql(name: str) -> str:
    value = f"IF(isnan({name}::DOUBLE), NULL, {name}::DOUBLE)"
    return (
        f"ln(1 + {value} - least(floor(min({value}) OVER ()), 0))"
        if name in SKEWED
        else value
    )


def _standardize_sql(name: str) -> str:
    z_score = f"({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ()"
    return f"IF(min({name}) OVER () = max({name}) OVER (), {name} * 0, {z_score}) AS {name}_z"


def _label_encode_sql(name: str) -> str:
    return f"IF({name} IS NULL, -1, dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1)::INT AS {name}_code"


CREDIT_MODEL_FEATURES = f"""
SELECT client_id, {", ".join(map(_standardize_sql, NUMERIC))}, {", ".join(map(_label_encode_sql, CATEGORICAL))}
FROM (SELECT * REPLACE ({", ".join(f"{_log_transform_sql(name)} AS {name}" for name in NUMERIC)}) FROM credit_applications)"""

_CURVE_CTE = """
scored AS (
    SELECT defaulted AS y, bureau_score AS score, bureau_score > 0 AS flagged
    FROM credit_applications WHERE defaulted IN (0, 1) AND NOT isnan(bureau_score)
),
curve AS (
    SELECT row_number() OVER down AS point_no, score AS threshold, sum(y) AS hits,
           (sum(sum(y)) OVER down)::BIGINT AS tp, (sum(sum(1 - y)) OVER down)::BIGINT AS fp,
           sum(sum(y)) OVER () AS positives, sum(sum(1 - y)) OVER () AS negatives
    FROM scored GROUP BY score WINDOW down AS (ORDER BY score DESC)
)"""

CREDIT_ROC_CURVE = f"""
WITH {_CURVE_CTE}
SELECT point_no, threshold, tp, fp,
       tp / nullif(positives, 0) AS true_positive_rate, fp / nullif(negatives, 0) AS false_positive_rate
FROM curve"""

CREDIT_PRECISION_RECALL_CURVE = f"""
WITH {_CURVE_CTE}
SELECT point_no, threshold, tp / (tp + fp) AS precision_score, coalesce(tp / nullif(positives, 0), 0) AS recall_score,
       row_number() OVER (ORDER BY abs(threshold), threshold) = 1 AS nearest_zero
FROM curve"""

CREDIT_SCORE_METRICS = f"""
WITH {_CURVE_CTE},
counts AS (
    SELECT count(*) FILTER (y = 1) AS positives, count(*) FILTER (y = 0) AS negatives,
           count(*) FILTER (y = 1 AND flagged) AS tp, count(*) FILTER (y = 0 AND NOT flagged) AS tn,
           count(*) FILTER (y = 0 AND flagged) AS fp, count(*) FILTER (y = 1 AND NOT flagged) AS fn
    FROM scored
),
midranks AS (SELECT y, (rank() OVER (ORDER BY score) + count(*) OVER (ORDER BY score)) / 2 AS midrank FROM scored)
SELECT *, coalesce((tp + tn) / nullif(positives + negatives, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score, coalesce(tp / nullif(positives, 0), 0) AS recall_score,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
       ((SELECT sum(y * midrank) FROM midranks) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS roc_auc,
       IF(positives * negatives > 0, (SELECT sum(hits * tp / (tp + fp)) FROM curve) / positives, NULL)
           AS average_precision,
       IF(positives * negatives > 0,
          precision_score * recall_score + (1 - recall_score) * positives / (positives + negatives), NULL)
           AS label_average_precision
FROM counts"""
