"""DuckDB SQL equivalents of the movie jobs, run against a view named ``movies``."""


def _split_names_sql(column: str) -> str:
    return f"list_filter(string_split(coalesce({column}, ''), '|'), lambda part: part != '')"


FILMS_CTE = f"""
films AS (
    SELECT *, revenue - budget AS profit,
           {_split_names_sql("actors")} AS actor_names, {_split_names_sql("director")} AS director_names,
           {_split_names_sql("genres")} AS genre_names, {_split_names_sql("production_companies")} AS studio_names,
           CASE WHEN regexp_full_match(release_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                THEN try_strptime(release_date, '%m/%d/%Y')::DATE END AS release_day,
           month(release_day)::INT AS release_month,
           ['winter', 'spring', 'summer', 'autumn'][release_month % 12 // 3 + 1] AS season
    FROM movies
)"""

_CREDITS_CTE = f"""{FILMS_CTE},
mentions AS (
    SELECT row_id, 'actor' AS subject, unnest(actor_names) AS name FROM films
    UNION ALL SELECT row_id, 'director', unnest(director_names) FROM films
    UNION ALL SELECT row_id, 'genre', unnest(genre_names) FROM films
    UNION ALL SELECT row_id, 'studio', unnest(studio_names) FROM films
    UNION ALL SELECT row_id, 'year', release_year::VARCHAR FROM films
    UNION ALL SELECT row_id, 'month', release_month::VARCHAR FROM films
    UNION ALL SELECT row_id, 'season', season FROM films
    UNION ALL SELECT row_id, 'period', '2012-2014' FROM films WHERE release_year BETWEEN 2012 AND 2014
),
credits AS (
    SELECT row_id, subject, name, count(*) AS mentions FROM mentions WHERE name IS NOT NULL GROUP BY ALL
),
credited AS (SELECT * FROM credits JOIN films USING (row_id)),
roles AS (SELECT row_id, name AS actor FROM credits WHERE subject = 'actor')"""

_PAIRS_CTE = f"""{_CREDITS_CTE},
pairs AS (
    SELECT a.actor AS actor_a, b.actor AS actor_b, count(*) AS films
    FROM roles a JOIN roles b ON a.row_id = b.row_id AND a.actor < b.actor GROUP BY ALL
)"""

_TOP_RATED_CTE = """
best_rated AS (
    SELECT row_id,
           row_number() OVER (ORDER BY rating DESC NULLS LAST, vote_count DESC NULLS LAST, row_id) AS place,
           original_title, rating AS vote_average, vote_count
    FROM (SELECT *, IF(isnan(vote_average), NULL, vote_average) AS rating FROM movies)
    QUALIFY place <= count(*) OVER () // 100 + 1
)"""

MOVIE_SUMMARY = f"""
WITH {FILMS_CTE}
SELECT count(*) AS films, count(DISTINCT imdb_id) AS distinct_ids, avg(runtime) AS mean_runtime,
       median(runtime) AS median_runtime, avg(budget) AS mean_budget,
       count(*) FILTER (profit > 0) AS profitable_films, count(*) FILTER (season = 'summer') AS summer_films
FROM films"""

MOVIE_DESCRIBE = f"WITH {FILMS_CTE}" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS feature, count(x) AS filled_rows, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median_value, quantile_cont(x, 0.75) AS q3,
       max(x) AS max_value
FROM (SELECT {name}::DOUBLE AS x FROM films) WHERE NOT isnan(x)"""
    for name in (
        "budget",
        "revenue",
        "profit",
        "runtime",
        "release_year",
        "vote_average",
        "vote_count",
    )
)

MOVIE_EXTREMES = f"""
WITH {FILMS_CTE},
amounts AS (
    SELECT row_id, imdb_id, original_title, unnest(['budget', 'runtime', 'profit']) AS measure,
           unnest([budget, runtime, profit]) AS amount
    FROM films
),
ends AS (
    SELECT measure, unnest(['max', 'min']) AS side, unnest([max(amount), min(amount)]) AS amount
    FROM amounts GROUP BY measure
)
SELECT measure, side, row_id, imdb_id, original_title, amount FROM amounts JOIN ends USING (measure, amount)"""

MOVIE_BEST_AND_WORST = f"""
WITH {_CREDITS_CTE}
SELECT subject AS scope, name AS scope_value, question, row_id, original_title, amount
FROM (
    SELECT *, unnest(['top_revenue', 'top_profit', 'lowest_profit']) AS question,
           unnest([revenue, profit, profit]) AS amount, unnest([-1, -1, 1]) AS direction
    FROM credited WHERE subject IN ('year', 'period', 'studio')
)
WHERE amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subject, name, question ORDER BY amount * direction, row_id) = 1"""

MOVIE_PROFIT_PIVOT = f"""
WITH {FILMS_CTE}
SELECT release_year,
       {", ".join(f"(sum(profit) FILTER (release_month = {m}))::BIGINT AS m{m:02d}" for m in range(1, 13))}
FROM films WHERE release_year IS NOT NULL AND release_month IS NOT NULL AND profit IS NOT NULL
GROUP BY release_year"""

MOVIE_BEST_MONTH_WINS = f"""
WITH {FILMS_CTE},
winners AS (
    SELECT release_month FROM films
    WHERE release_year IS NOT NULL AND release_month IS NOT NULL AND profit IS NOT NULL
    GROUP BY release_year, release_month
    QUALIFY row_number() OVER (PARTITION BY release_year ORDER BY sum(profit) DESC, release_month) = 1
),
tallies AS (
    SELECT m::INT AS release_month, (SELECT count(*) FROM films WHERE films.release_month = m) AS films,
           (SELECT count(*) FROM winners WHERE winners.release_month = m) AS years_won
    FROM range(1, 13) calendar(m)
)
SELECT *, years_won > 0 AND years_won = max(years_won) OVER () AS is_best FROM tallies"""

MOVIE_TITLE_VOCABULARY = """
SELECT token, count(*) AS occurrences, count(*) OVER () AS vocabulary_size
FROM (SELECT unnest(string_split(lower(original_title), ' ')) AS token FROM movies) GROUP BY token"""

MOVIE_TOP_PERCENT = f"WITH {_TOP_RATED_CTE} SELECT * FROM best_rated"

MOVIE_TOP_PERCENT_SETS = f"""
WITH {_CREDITS_CTE}, {_TOP_RATED_CTE},
filmographies AS (
    SELECT DISTINCT name, original_title, original_title IN (SELECT original_title FROM best_rated) AS in_top
    FROM credited WHERE subject = 'director' AND original_title IS NOT NULL
)
SELECT name AS director, count(*) AS titles, count(*) FILTER (in_top) AS titles_in_top,
       titles = titles_in_top AS all_in_top
FROM filmographies GROUP BY name"""

MOVIE_CREDIT_TOTALS = f"""
WITH {_CREDITS_CTE}
SELECT subject, name AS credit_name, sum(mentions)::BIGINT AS mentions, count(*) AS films,
       count(*) FILTER (profit > 0) AS profitable_films, profitable_films / count(*) AS success_rate,
       sum(profit)::BIGINT AS total_profit, sum(revenue)::BIGINT AS total_revenue
FROM credited WHERE subject IN ('actor', 'director', 'genre', 'studio') GROUP BY subject, name"""

MOVIE_HIGH_BUDGET_ACTORS = f"""
WITH {_CREDITS_CTE}
SELECT name AS actor, count(*) AS films, rank() OVER (ORDER BY count(*) DESC) AS place
FROM credited WHERE subject = 'actor' AND budget > (SELECT avg(budget) FROM movies) GROUP BY name"""

MOVIE_QUESTION_REPORT = f"""
WITH {_CREDITS_CTE},
scores AS (
    SELECT subject, name AS winner,
           unnest(['films', 'profitable_films', 'high_budget_films', 'winter_films',
                   'total_profit', 'total_revenue', 'mean_title_length']) AS measure,
           unnest([count(*), count(*) FILTER (profit > 0),
                   count(*) FILTER (budget > (SELECT avg(budget) FROM movies)), count(*) FILTER (season = 'winter'),
                   sum(profit), sum(revenue), avg(length(original_title))]::DOUBLE[]) AS score
    FROM credited WHERE subject NOT IN ('season', 'period') GROUP BY subject, name
)
SELECT subject, measure, winner, score FROM scores QUALIFY score = max(score) OVER (PARTITION BY subject, measure)"""

MOVIE_SLICE_LEADERS = f"""
WITH {_CREDITS_CTE},
amounts AS (
    SELECT part.subject AS slice_kind, part.name AS slice_value, person.subject,
           unnest(['films', 'total_revenue', 'total_profit']) AS measure, person.name AS leader,
           unnest([count(*), sum(revenue), sum(profit)])::BIGINT AS amount
    FROM credits part JOIN credited person USING (row_id)
    WHERE part.subject IN ('genre', 'year', 'season') AND person.subject IN ('actor', 'director', 'studio')
    GROUP BY part.subject, part.name, person.subject, person.name
)
SELECT * FROM amounts WHERE amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY slice_kind, slice_value, subject, measure ORDER BY amount DESC, leader) = 1"""

MOVIE_ACTOR_TOP_GENRE = f"""
WITH {_CREDITS_CTE},
careers AS (SELECT actor, count(*) AS films FROM roles GROUP BY actor)
SELECT actor, name AS genre, count(*) AS genre_films, films
FROM roles JOIN credits USING (row_id) JOIN careers USING (actor)
WHERE subject = 'genre' GROUP BY actor, name, films
QUALIFY row_number() OVER (PARTITION BY actor ORDER BY count(*) DESC, name) = 1"""

MOVIE_STUDIO_BEST_YEAR = f"""
WITH {_CREDITS_CTE}
SELECT name AS studio, release_year, count(*) AS films,
       sum(profit)::BIGINT AS total_profit, sum(revenue)::BIGINT AS total_revenue
FROM credited WHERE subject = 'studio' AND release_year IS NOT NULL AND profit IS NOT NULL
GROUP BY name, release_year
QUALIFY row_number() OVER (PARTITION BY name ORDER BY sum(profit) DESC, release_year) = 1"""

MOVIE_STUDIO_TEXT_LENGTHS = rf"""
WITH {_CREDITS_CTE}
SELECT name AS studio, count(*) AS films, avg(length(original_title)) AS mean_title_chars,
       avg(len(regexp_extract_all(original_title, '[\pL\p{{Nd}}_]+'))) AS mean_title_words,
       avg(len(regexp_extract_all(overview, '[\pL\p{{Nd}}_]+'))) AS mean_overview_words
FROM credited WHERE subject = 'studio' GROUP BY name"""


def _search_totals_sql(subject: str, column: str) -> str:
    return f"""
WITH {_CREDITS_CTE}
SELECT term, count(*) AS films, coalesce(sum(profit), 0)::BIGINT AS total_profit,
       avg(length(original_title)) AS mean_title_length
FROM (SELECT DISTINCT name AS term FROM credits WHERE subject = '{subject}') JOIN films ON contains({column}, term)
GROUP BY term"""


MOVIE_STUDIO_SEARCH_TOTALS = _search_totals_sql("studio", "production_companies")
MOVIE_DIRECTOR_SEARCH_TOTALS = _search_totals_sql("director", "director")

MOVIE_ACTOR_PAIRS = f"WITH {_PAIRS_CTE} SELECT * FROM pairs"

MOVIE_TOP_PAIRS = f"{MOVIE_ACTOR_PAIRS} ORDER BY films DESC, actor_a, actor_b LIMIT 20"

MOVIE_LISTED_PAIR_COUNTS = f"""
WITH {_PAIRS_CTE},
stars AS (SELECT actor FROM roles GROUP BY actor ORDER BY count(*) DESC, actor LIMIT 10)
SELECT actor_a, actor_b, coalesce(pairs.films, 0) AS films
FROM stars a(actor_a) JOIN stars b(actor_b) ON actor_a < actor_b LEFT JOIN pairs USING (actor_a, actor_b)"""

MOVIE_FREQUENT_PAIRS = f"""
WITH {_PAIRS_CTE}
SELECT actor_a, actor_b, films AS films_estimate, (sum(films) OVER ())::BIGINT AS total_pairs
FROM pairs QUALIFY films * 10000 > total_pairs"""

MOVIE_ACTOR_TROUPES = f"""
WITH RECURSIVE {_PAIRS_CTE},
links AS (SELECT unnest([actor_a, actor_b]) AS actor, unnest([actor_b, actor_a]) AS partner FROM pairs WHERE films > 1),
reached(origin, actor) AS (
    SELECT actor, actor FROM links GROUP BY actor HAVING actor < min(partner)
    UNION
    SELECT origin, partner FROM reached JOIN links USING (actor) WHERE partner > origin
)
SELECT actor, min(origin) AS troupe, count(*) OVER (PARTITION BY min(origin)) AS troupe_size
FROM reached GROUP BY actor"""
