"""DuckDB SQL equivalents of the segment and cohort jobs, run against views named after the input tables."""

_IP_NUMBERS_CTE = r"""
octets AS (
    SELECT id, CASE WHEN regexp_full_match(last_sign_in_ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
                    THEN string_split(last_sign_in_ip, '.')::BIGINT[] END AS o
    FROM shop_users
),
ip_numbers AS (
    SELECT id, CASE WHEN list_max(o) <= 255 THEN o[1] * 16777216 + o[2] * 65536 + o[3] * 256 + o[4] END AS ip_number
    FROM octets
)"""

_SEGMENT_CTE = f"""{_IP_NUMBERS_CTE},
residents AS (
    SELECT addressable_id
    FROM addresses
    JOIN geo_places city ON city.id = city_id AND city.place_kind = 'city'
    JOIN geo_places province ON province.id = city.parent_id AND province.place_kind = 'region'
    JOIN geo_places country ON country.id = province.parent_id AND country.place_kind = 'country'
    WHERE country.country_code = 'RU'
),
signed_in_at_home AS (
    SELECT id FROM ip_numbers JOIN ip_ranges ON ip_number BETWEEN ip_from AND ip_to WHERE country_code = 'RU'
),
signals AS (
    SELECT id AS user_id, phone, date_trunc('month', created_at)::DATE AS reg_month,
           id IN (FROM residents) AS by_address,
           coalesce(regexp_full_match(phone, '(73|74|78|79)[0-9]+'), false) AS by_phone,
           id IN (FROM signed_in_at_home) AS by_ip
    FROM shop_users
),
segment AS (SELECT *, by_address OR by_phone OR by_ip AS is_home FROM signals)"""

_MATRIX_CTE = f"""{_SEGMENT_CTE},
bought AS (
    SELECT DISTINCT carts.id, user_id, is_home, reg_month,
           date_trunc('month', purchased_at)::DATE AS purch_month, date_trunc('month', loaded_at)::DATE AS load_month
    FROM carts JOIN segment USING (user_id)
    WHERE cart_state = 'successful' AND purchased_at IS NOT NULL AND reg_month IS NOT NULL
),
sizes AS (SELECT reg_month, count(*) AS users FROM segment WHERE is_home GROUP BY reg_month),
matrix AS (
    SELECT reg_month, purch_month, users, count(*) AS carts,
           count(*) FILTER (load_month > purch_month) AS late_carts,
           max(load_month) AS last_load_month, count(*) / users AS convers
    FROM bought JOIN sizes USING (reg_month)
    WHERE is_home
    GROUP BY reg_month, purch_month, users
)"""

USER_IP_COUNTRIES = f"""
WITH {_IP_NUMBERS_CTE},
found AS (
    SELECT id, list_sort(list_distinct(list(country_code))) AS codes
    FROM ip_numbers JOIN ip_ranges ON ip_number BETWEEN ip_from AND ip_to
    GROUP BY id
)
SELECT id AS user_id, ip_number, coalesce(codes, []) AS country_codes FROM ip_numbers LEFT JOIN found USING (id)"""

USER_SEGMENT = f"WITH {_SEGMENT_CTE} SELECT user_id, by_address, by_phone, by_ip, is_home FROM segment"

SEGMENT_SIGNAL_COUNTS = f"""
WITH {_SEGMENT_CTE}
SELECT count(*) AS users, count(*) FILTER (by_address) AS by_address, count(*) FILTER (by_phone) AS by_phone,
       count(*) FILTER (by_ip) AS by_ip, count(*) FILTER (is_home) AS by_any,
       count(phone) FILTER (NOT by_phone) AS foreign_phone
FROM segment"""

COHORT_MATRIX = f"WITH {_MATRIX_CTE} SELECT reg_month, purch_month, users, carts, convers FROM matrix"

COHORT_MATRIX_WITH_LOADS = f"WITH {_MATRIX_CTE} SELECT * FROM matrix"

COHORT_CONVERSION = f"""
WITH {_MATRIX_CTE}
SELECT reg_month, users, purch_month, carts, convers
FROM matrix WHERE purch_month = reg_month AND users >= 100 ORDER BY convers DESC, reg_month"""

COHORT_TOTAL_CONVERSION = f"""
WITH {_MATRIX_CTE}
SELECT reg_month, users, sum(carts)::BIGINT AS carts, sum(carts) / users AS total_convers,
       rank() OVER (ORDER BY sum(carts) / users DESC)::INT AS place
FROM matrix WHERE users >= 100 GROUP BY reg_month, users"""

COHORT_SEGMENT_COMPARE = f"""
WITH {_MATRIX_CTE},
sign_ups AS (
    SELECT reg_month, count(*) FILTER (is_home) AS home_users, count(*) FILTER (NOT is_home) AS other_users
    FROM segment GROUP BY reg_month
),
cells AS (
    SELECT reg_month, purch_month,
           count(*) FILTER (is_home) AS home_carts, count(*) FILTER (NOT is_home) AS other_carts
    FROM bought GROUP BY reg_month, purch_month
)
SELECT reg_month, purch_month, home_users, home_carts, home_carts / nullif(home_users, 0) AS home_convers,
       other_users, other_carts, other_carts / nullif(other_users, 0) AS other_convers
FROM cells JOIN sign_ups USING (reg_month)"""

COHORT_YEAR_OVER_YEAR = f"""
WITH {_MATRIX_CTE},
to_year_end AS (
    SELECT reg_month, coalesce(sum(carts) FILTER (year(purch_month) <= year(reg_month)), 0) / users AS convers
    FROM sizes LEFT JOIN matrix USING (reg_month, users) GROUP BY reg_month, users
),
compared AS (
    SELECT month_no::INT AS month_no, earlier.convers AS convers_2017, later.convers AS convers_2018,
           later.convers / nullif(earlier.convers, 0) AS growth
    FROM range(1, 13) calendar(month_no)
    LEFT JOIN to_year_end earlier ON earlier.reg_month = make_date(2017, month_no, 1)
    LEFT JOIN to_year_end later ON later.reg_month = make_date(2018, month_no, 1)
)
SELECT *, (SELECT avg(growth) FROM compared WHERE month_no <= 6) AS mean_growth FROM compared"""

EXACT_COHORT_BUYERS = f"""
WITH {_MATRIX_CTE}
SELECT strftime(reg_month, '%Y-%m') AS reg_month, coalesce(strftime(purch_month, '%Y-%m'), 'all') AS purch_month,
       users, count(DISTINCT user_id) AS buyers
FROM bought JOIN sizes USING (reg_month)
WHERE is_home
GROUP BY reg_month, users, ROLLUP (purch_month)"""

COHORT_PERIOD_REPORT = f"""
WITH {_MATRIX_CTE}
SELECT period_name, reg_month, users, count(DISTINCT id) AS carts, count(DISTINCT id) / users AS convers
FROM bought JOIN sizes USING (reg_month)
JOIN (VALUES ('2017'), ('2018'), ('all')) periods(period_name) ON period_name IN ('all', year(purch_month)::VARCHAR)
WHERE is_home GROUP BY period_name, reg_month, users"""
