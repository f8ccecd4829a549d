from datetime import date

from tablecraft.plans.movies import jobs, sql
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_current_version,
    parametrize_sql_jobs,
    run_sql,
    sum_shuffle_metric,
    write_tables,
)


@parametrize_sql_jobs(
    {
        jobs.movie_summary: sql.MOVIE_SUMMARY,
        jobs.movie_describe: sql.MOVIE_DESCRIBE,
        jobs.movie_extremes: sql.MOVIE_EXTREMES,
        jobs.movie_best_and_worst: sql.MOVIE_BEST_AND_WORST,
        jobs.movie_profit_pivot: sql.MOVIE_PROFIT_PIVOT,
        jobs.movie_best_month_wins: sql.MOVIE_BEST_MONTH_WINS,
        jobs.movie_title_vocabulary: sql.MOVIE_TITLE_VOCABULARY,
        jobs.movie_top_percent: sql.MOVIE_TOP_PERCENT,
        jobs.movie_top_percent_sets: sql.MOVIE_TOP_PERCENT_SETS,
        jobs.movie_credit_totals: sql.MOVIE_CREDIT_TOTALS,
        jobs.movie_high_budget_actors: sql.MOVIE_HIGH_BUDGET_ACTORS,
        jobs.movie_question_report: sql.MOVIE_QUESTION_REPORT,
        jobs.movie_slice_leaders: sql.MOVIE_SLICE_LEADERS,
        jobs.movie_actor_top_genre: sql.MOVIE_ACTOR_TOP_GENRE,
        jobs.movie_studio_best_year: sql.MOVIE_STUDIO_BEST_YEAR,
        jobs.movie_studio_text_lengths: sql.MOVIE_STUDIO_TEXT_LENGTHS,
        jobs.movie_studio_search_totals: sql.MOVIE_STUDIO_SEARCH_TOTALS,
        jobs.movie_director_search_totals: sql.MOVIE_DIRECTOR_SEARCH_TOTALS,
        jobs.movie_actor_pairs: sql.MOVIE_ACTOR_PAIRS,
        jobs.movie_top_pairs: sql.MOVIE_TOP_PAIRS,
        jobs.movie_listed_pair_counts: sql.MOVIE_LISTED_PAIR_COUNTS,
        jobs.movie_frequent_pairs_approx: sql.MOVIE_FREQUENT_PAIRS,
        jobs.movie_actor_troupes: sql.MOVIE_ACTOR_TROUPES,
    }
)
def test_matches_sql(compare_with_sql, job, statement):
    compare_with_sql(job, statement)


def test_slice_leaders_shuffle_each_credit_once_regardless_of_slice_count(
    spark, tmp_path
):
    base_row = {
        "genres": "A|B|C|D",
        "release_year": 2001,
        "release_date": "6/9/2001",
        "production_companies": "Big",
    }
    films = [
        base_row | {"row_id": i, "actors": f"a{i}|b{i}", "revenue": i, "budget": 7}
        for i in range(1000)
    ]
    data_dir = write_tables(tmp_path, movies=films)
    assert sum_shuffle_metric(jobs.movie_slice_leaders(spark, data_dir)) < 2.5 * len(
        films
    )
    assert_matches_sql(
        jobs.movie_slice_leaders(spark, data_dir), data_dir, sql.MOVIE_SLICE_LEADERS
    )


def test_slice_leaders_count_duplicate_films_and_skip_missing_values(spark, tmp_path):
    columns = (
        "row_id",
        "actors",
        "director",
        "genres",
        "release_year",
        "budget",
        "revenue",
    )
    films = [(1, "X|X||Y", "X", "G|G", None, None, 5)] * 2 + [
        (2, "Y", "", "G", None, 9, 1),
        (3, "Z", None, "", 1999),
    ]
    data_dir = write_tables(
        tmp_path, movies=[dict(zip(columns, film)) for film in [*films, (4, "Q"), (5,)]]
    )
    expected = {
        ("genre", "G", "actor"): [
            ("films", "Y", 3),
            ("total_revenue", "Y", 11),
            ("total_profit", "Y", -8),
        ],
        ("genre", "G", "director"): [("films", "X", 2), ("total_revenue", "X", 10)],
        ("year", "1999", "actor"): [("films", "Z", 1)],
    }
    actual = jobs.movie_slice_leaders(spark, data_dir)
    assert_rows(
        actual, [(*key, *row) for key, rows in expected.items() for row in rows]
    )


def test_actor_pairs_shuffle_at_most_one_row_per_credit_of_distinct_casts(
    spark, tmp_path
):
    casts = [
        "|".join(f"actor {film_id} {actor_id}" for actor_id in range(10))
        for film_id in range(200)
    ]
    data_dir = write_tables(
        tmp_path,
        movies=[{"row_id": 1, "actors": cast} for cast in [*casts * 3, None, "", "|"]],
    )
    assert sum_shuffle_metric(jobs.movie_actor_pairs(spark, data_dir)) <= 10 * len(
        casts
    )
    assert_rows(
        jobs.movie_actor_pairs(spark, data_dir).groupBy("films").count(),
        [(3, 45 * len(casts))],
    )


def test_catalog_load_handles_quotes_multiline_fields_and_invalid_dates(
    spark, tmp_path
):
    csv_path = tmp_path / "films.csv"
    csv_path.write_text(
        "row_id,imdb_id,original_title,budget,revenue,runtime,actors,director,genres,production_companies,"
        "overview,release_date,release_year,vote_average,vote_count\n"
        '1,m1,"""Go"",\nAgain",5,9,90,B|A|B|,D|D,,"Films, The",,6/9/2015,2015,NaN,3\n'
        '2,m2,"",5,,90,,,,,,TBA,,,\n'
    )
    release_fields = (date(2015, 6, 9), 6, "June", "summer")
    expected = [
        (
            1,
            '"Go",\nAgain (m1)',
            4,
            True,
            ["B", "A"],
            ["D", "D"],
            [],
            ["Films, The"],
            *release_fields,
        ),
        (2, None, None, None, [], [], [], [], None, None, None, None),
    ]
    assert_rows(jobs.movie_catalog_load(spark, str(csv_path)), expected)


def test_imported_file_is_readable_by_downstream_jobs(spark, tmp_path):
    csv_path = tmp_path / "own.txt"
    csv_path.write_text(
        "cast,Notes,imdb_id,Original Title,budget,revenue,runtime,director,genres,production_companies,"
        "overview,release_date,release_year,vote_average,vote_count\n"
        'A|B,x,m1,"Two\nlines",5,9,90,,,,"",,,NaN,3\n'
        + "A|B|C,x,m2,,,,,,,,,,,7.5,\n" * 2
    )
    imported_df = jobs.movie_file_import(
        spark, str(csv_path), str(tmp_path), {"cast": "actors"}
    )
    expected = [
        (1, "Two\nlines", None, None),
        (2, None, None, 7.5),
        (3, None, None, 7.5),
    ]
    assert_rows(
        imported_df.select("row_id", "original_title", "overview", "vote_average"),
        expected,
    )
    data_dir = get_current_version(spark, tmp_path, "imported_films").folder
    assert_rows(
        jobs.movie_actor_pairs(spark, data_dir),
        [("A", "B", 3), ("A", "C", 2), ("B", "C", 2)],
    )


def test_candidate_scoring_handles_ties_and_unmatched_candidates(spark, tmp_path):
    columns = (
        "row_id",
        "original_title",
        "director",
        "actors",
        "budget",
        "revenue",
        "vote_average",
    )
    films = [
        (1, "Top", "Al Bo|Cy", "X|Y", 1, 2, 9.0),
        (2, "Low", "Al", "X|Y|Z", 1, None, 1.0),
        (3, "Top", None, None),
    ]
    data_dir = write_tables(
        tmp_path, movies=[dict(zip(columns, film)) for film in films]
    )
    actual = jobs.movie_candidate_answers(
        spark, data_dir, ["Al", "Bo", "Cy", "al"], ["X|Z", "Y|X"], ["Top", "Top|Low"]
    )
    expected = {
        "director": [(2, 0.5, False), (1, 1.0, True), (1, 1.0, True), (0, None, False)],
        "pair": [(1, 1.0, False), (2, 2.0, True)],
        "titles": [(1, 1.0, True), (1, 0.0, False)],
    }
    assert_rows(
        actual,
        [
            (name, number, *row)
            for name, rows in expected.items()
            for number, row in enumerate(rows, 1)
        ],
    )
    assert_rows(
        jobs.movie_candidate_answers(spark, data_dir, [], ["X|Q"], []),
        [("pair", 1, 0, 0.0, False)],
    )
    assert_rows(
        jobs.movie_listed_pair_counts(spark, data_dir, pairs=["Y|X", "X|Q"]),
        [("X", "Y", 2), ("Q", "X", 0)],
    )
    title_sets_df = jobs.movie_top_percent_sets(
        spark, data_dir, title_sets=["Top", "Top|Low"]
    )
    assert_rows(title_sets_df, [("Top", 1, 1, True), ("Top|Low", 2, 1, False)])


def test_studio_search_matches_literally_and_keeps_unmatched_terms(spark, awkward_dir):
    actual = jobs.movie_studio_search_totals(
        spark, awkward_dir, terms=["A.C", "cme", "Absent"]
    )
    assert_rows(
        actual,
        [("A.C", 1, -50, 9.0), ("cme", 2, 5_999_999_980, 11.0), ("Absent", 0, 0, None)],
    )


def collect_answers(answers_df) -> dict:
    return {
        f"{row.question_set}{row.question_no}": (row.answer, row.figure)
        for row in answers_df.collect()
    }


def test_answer_sheet_matches_hand_computed_values(spark, awkward_dir):
    top_profit_film = "Two  Spaces (m1)"
    studio_loss_film = "ÉLAN élan (m2)"
    total_profit = 5_999_999_980
    expected = {
        "A1 B1": ("Winter (m5)", 90),
        "A2 B2": (" ()", 10),
        "A3 B3": (" Edge  (m3)", 0),
        "A4 B4": ("4.25", 4.25),
        "A5 B5": ("3.5", 3.5),
        "A6 B6": (top_profit_film, 2_999_999_990),
        "A7 B7 A10 B10": ("Winter (m5)", -70),
        "A8 B8 A28 B22": ("3", 3),
        "A9 B9": ("😀 Grin (m4)", 0),
        "A11 B11": ("Action", 3),
        "A12 B12": ("Action", 2),
        "A13 A14": ("Cy", 3),
        "A15": ("Cy", total_profit + 1),
        "B13": ("Cy", 6_000_000_002),
        "B14": ("Cy", 2),
        "A16": ("Ann Lee", total_profit),
        "A17": ("ｚ", -70),
        "B15": ("ｚ", 20),
        "A18 B16": ("Bo", 2),
        "A19 B17": ("Drama", 2),
        "A20": ("Solo", 3),
        "A21": ("Acme Films", 2),
        "A22": ("Solo", 0),
        "A23": ("A", -50),
        "A24 B18": (studio_loss_film, -50),
        "A25": ("2015", total_profit),
        "B19": ("2015", 6_000_000_000),
        "A26 B20": ("2015", total_profit),
        "A27 B21": ("June", 2),
        "A29 B23": ("Ed", 1),
        "A30": ("February", 1),
        "A31 B24": ("Acme Films", 11),
        "A32": ("Acme Films", 2),
        "B25": ("Acme Films", 4),
        "A33": ("10", 10),
        "A34 B26": ("the 1 in the table best_rated, rated 9.0 or higher", 1),
        "A35 B27": ("Ann Lee & Bo", 2),
        "A36": ("Cy", 1),
    }
    actual = collect_answers(
        jobs.movie_answer_sheet(
            spark, awkward_dir, actor="Ann Lee", flop_studio="C+(", year_studio="cme"
        )
    )
    assert actual == {
        question: answer
        for questions, answer in expected.items()
        for question in questions.split()
    }


def test_answer_sheet_answers_every_question_for_full_catalog(
    spark, sample_dir, tmp_path
):
    answers = collect_answers(jobs.movie_answer_sheet(spark, sample_dir, str(tmp_path)))
    top_rated_df = get_current_version(
        spark, tmp_path, "movie_answer_sheet"
    ).read_table("best_rated")
    assert_matches_sql(top_rated_df, sample_dir, sql.MOVIE_TOP_PERCENT)
    assert len(answers) == 36 + 27 and all(answer for answer, _ in answers.values())
    _, [(actor_a, actor_b, film_count)] = run_sql(
        sample_dir,
        f"{sql.MOVIE_ACTOR_PAIRS} ORDER BY films DESC, actor_a, actor_b LIMIT 1",
    )
    assert answers["A35"] == (f"{actor_a} & {actor_b}", film_count)
