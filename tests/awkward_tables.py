"""Small input tables in which nearly every row is an edge case.

All data is synthetic, including the phone numbers, the IP addresses and the
deliberately malformed pages.
"""

import json
from datetime import date, datetime

from tests.support import NAN

NBSP = "\N{NO-BREAK SPACE}"


def at(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


def add_row_ids(id_col: str, rows: list[dict]) -> list[dict]:
    return [{id_col: row_id, **row} for row_id, row in enumerate(rows, start=1)]


SHOP_USERS = [
    (1, "79001", "1.2.3.4", at("2017-01-31 23:59:59.999999")),
    (2, "79001\n", "1.2.3.0", at("2017-01-01")),
    (3, "+79001", "1.2.3.255", at("2018-01-15")),
    (4, "79", "1.2.4.0", at("2018-01-15")),
    (5, "", "1.2.3.256", at("2018-02-01")),
    (6, None, " 1.2.3.4", at("2018-02-01")),
    (7, "7312", None, None),
    (8, "7９12", "001.002.003.004", at("2017-02-10")),
    (9, "4412", "200.1.2.3", at("2017-02-10")),
    (10, "7412", "255.255.255.255", at("2018-07-01")),
    (11, None, "::1", at("2016-05-05")),
    (12, None, "0.0.0.0", at("2016-05-05")),
    (13, None, "9.9.9.9", at("2016-06-05")),
    (14, None, "1.2.3.4\n", at("2016-06-05")),
]
GEO_PLACES = [
    (1, "country", None, "RU", "Home"),
    (2, "country", None, "ru", "Elsewhere"),
    (10, "region", 1, None, "North"),
    (11, "region", 2, None, "South"),
    (12, "region", None, "RU", "Adrift"),
    (100, "city", 10, None, "Inland"),
    (101, "city", 11, None, "Abroad"),
    (102, "city", 1, None, "Skips its region"),
    (103, "city", 12, None, "In a region without a country"),
]
ADDRESSES = [
    (1, 100),
    (1, 100),
    (5, 100),
    (5, 101),
    (6, 102),
    (6, 103),
    (6, 10),
    (11, None),
    (99, 100),
]
IP_RANGES = [
    (16909056, 16909311, "RU"),
    (16909056, 16909311, "RU"),
    (16909060, 16909060, "RU"),
    (16909000, 16909060, "-"),
    (16909312, 16909000, "RU"),
    (3 * 2**30, 3 * 2**30 + 2**28, "RU"),
    (-5, 2**40, "XX"),
    (2**32 - 1, 2**33, "ru"),
    (-9, -1, "RU"),
    (0, 2**32, None),
]
CARTS = [
    (cart_id, user_id, state, at(purchased_at), at(loaded_at))
    for cart_id, user_id, state, purchased_at, loaded_at in [
        (1, 1, "successful", "2017-01-31 23:59:59.999999", "2017-02-01"),
        (1, 1, "successful", "2017-01-31 23:59:59.999999", "2017-02-01"),
        (2, 1, "successful", "2017-02-01", "2017-02-01"),
        (3, 1, "successful", "2016-12-24", "2019-03-02"),
        (4, 1, "successful", "2018-01-01", "2018-01-01"),
        (5, 2, "successful", "2017-01-05", "2019-03-01"),
        (6, 3, "Successful", "2018-01-20", "2018-01-20"),
        (7, 3, "successful", None, "2018-01-20"),
        (8, 3, "successful", "2018-12-31", "2019-02-28 23:00"),
        (9, 4, "successful", "2018-03-01", "2018-03-01"),
        (10, 7, "successful", "2018-03-01", "2018-03-01"),
        (11, None, "successful", "2018-03-01", "2018-03-01"),
        (12, 99, "successful", "2018-03-01", "2018-03-01"),
        (13, 5, None, "2018-03-01", "2018-03-01"),
        (14, 11, "successful", "2016-05-06", "2016-05-06"),
        (15, 5, "successful", "2018-02-02", "2018-02-02"),
    ]
]

_FILM_COLUMNS = (
    "imdb_id",
    "original_title",
    "budget",
    "revenue",
    "runtime",
    "actors",
    "director",
    "genres",
    "production_companies",
    "overview",
    "release_date",
    "release_year",
    "vote_average",
    "vote_count",
)
_LARGE_CAST = "|".join(f"Extra {i}" for i in range(70))
MOVIES = add_row_ids(
    "row_id",
    [
        dict(zip(_FILM_COLUMNS, film))
        for film in [
            (
                "m1",
                "Two  Spaces",
                10,
                3_000_000_000,
                1,
                "Ann Lee|Bo|Ann Lee|",
                "Cy",
                "Action|Drama",
                "Acme|Acme Films",
                'Said "hi",\nthen left',
                "6/9/2015",
                2015,
                9.0,
                5,
            ),
            (
                "m1",
                "Two  Spaces",
                10,
                3_000_000_000,
                2,
                "Bo|Ann Lee",
                "Cy|Cy",
                "Drama",
                "Acme Films",
                "well-known it's_1",
                "06/09/2015",
                2015,
                9.0,
                5,
            ),
            (
                "m2",
                "ÉLAN élan",
                50,
                0,
                3,
                "Ann Leeds|Bo|ann lee",
                "Di",
                "Comedy|drama",
                "A.C+(me)|A",
                "Привет, мир",
                "2/30/2012",
                2012,
                NAN,
                900,
            ),
            (
                "",
                "",
                50,
                50,
                10,
                "Bo| Bo|Ann Leeds",
                "Di|Ed",
                "",
                "AxC+(me)",
                "",
                "12/1/2012",
                2013,
                None,
                None,
            ),
            (
                None,
                None,
                None,
                7,
                None,
                None,
                None,
                None,
                None,
                None,
                None,
                None,
                None,
                None,
            ),
            (
                "m3",
                " Edge ",
                5,
                None,
                0,
                _LARGE_CAST,
                "Ed",
                "Drama",
                "me",
                None,
                "2008-01-05",
                2008,
                9.0,
                None,
            ),
            (
                "m4",
                "😀 Grin",
                0,
                0,
                10,
                f"{_LARGE_CAST}|Bo",
                "Ed",
                "Comedy",
                "Solo|Solo",
                "x",
                "1/5/2008\n",
                2008,
                1.0,
                1,
            ),
            (
                "m5",
                "Winter",
                90,
                20,
                4,
                "Zed|😀|ｚ",
                "|",
                "Action",
                "Solo",
                "a b",
                "2/29/2012",
                2012,
                2.0,
                1,
            ),
            (
                "m6",
                "No Year",
                1,
                2,
                4,
                "😀|ｚ",
                "Cy",
                "Action",
                "Solo",
                "a",
                "7/4/1999",
                None,
                2.0,
                1,
            ),
        ]
    ],
)

_RESTAURANT_COLUMNS = (
    "restaurant_id",
    "id_ta",
    "city",
    "cuisine_style",
    "ranking",
    "price_range",
    "review_count",
    "reviews",
    "rating",
    "is_train",
)
RESTAURANTS = add_row_ids(
    "row_id",
    [
        dict(zip(_RESTAURANT_COLUMNS, restaurant))
        for restaurant in [
            (
                "c1",
                "v1",
                "Porto",
                "['Grill', 'Tea Room', 'Grill']",
                1.0,
                "$",
                0,
                "[['Good GOOD soup', 'Not bad there'], ['03/10/2017', '03/01/2017']]",
                4.5,
                1,
            ),
            ("c1", "v1", "Oporto", "['grill']", 7.0, "$$$$", 3, "[[], []]", 4.0, 1),
            ("c1", "v1", "Oporto", "Grill", 4.0, "$$ - $$$", -1, None, None, 0),
            (
                "c1",
                "v2",
                "Twin",
                "[]",
                NAN,
                "$$",
                -4,
                "[['naïve for|ok'], ['02/30/2017']]",
                NAN,
                1,
            ),
            ("c1", None, "Twin", "nan", 3.0, None, None, "nan", 3.0, 1),
            ("c2", "", "Twin", "empty", 3.0, "", 8, "", 2.0, 1),
            (
                "c2",
                "v3",
                "porto",
                "['', 'Tea_Room', '${env:HOME}']",
                0.0,
                "$",
                1,
                "[[\"It's mixed\"], ['01/01/2018', '01/01/2018']]",
                None,
                1,
            ),
            (None, "v4", None, None, 5.0, "$", 2, "[['not'], ['12/31/2016']]", 1.0, 1),
            (
                "",
                "v5",
                "Ghost",
                "",
                2.0,
                "$$$$",
                9,
                "[['the and for'], ['01/02/2016', '99/99/2016']]",
                5.0,
                1,
            ),
            (
                "c3",
                "v6",
                "Ghost",
                "['grill', 'Café', 'back\\slash']",
                8.0,
                "$",
                5,
                "[['bad'], []]",
                3.5,
                1,
            ),
            ("c4", "v7", "Quiet", "['Tea Room']", None, None, 1, None, 3.0, 0),
            ("c5", "v8", "Stateless", "Chef's Table", 0.0, "$", 1, None, 2.5, 1),
        ]
    ],
)
GAZETTEER = [
    (1, "Porto", "admin", 1500.9, "Portugal", 300.0, ["Grill", None]),
    (2, "Twin", "minor", NAN, "Smallland", 10.0, None),
    (3, "Twin", "primary", 9e6, "Bigland", 10.0, ["Grill"]),
    (4, "Ghost", "primary", 0.0, "Æland", 0.0, []),
    (5, "Quiet", None, 20.0, "Portugal", NAN, ["Tea Room"]),
    (6, None, None, 1.0, "Nowhere", 1.0, []),
    (7, "Stateless", None, 5.0, None, 2.0, ["Chef's Table"]),
]
LEXICON_LINES = [
    (line_id, list_name, line)
    for line_id, (list_name, line) in enumerate(
        [
            *(("positive", line) for line in ["; soup", " ;there", "", None]),
            *(
                ("positive", line)
                for line in ["good", "good \r", "Soup", "mixed", "naïve"]
            ),
            *(
                ("negative", line)
                for line in [
                    "\tbad",
                    "mixed",
                    "two words",
                    "it's",
                    "inner\rreturn",
                    "inner\nfeed",
                ]
            ),
            ("neutral", "soup"),
        ]
    )
]

CREDIT_APPLICATIONS = [
    (client_id, date(2019, 1, client_id), *values)
    for client_id, values in enumerate(
        [
            (1, 20, 0, -10.5, 0.5, 0, 0, 0, 1, 1, "own", "a", "North", 3, 1, 1),
            (2, 30, 100, 0.0, 0.5, 1, 0, 1, 1, 0, "own", "b", "north", 3, 0, 1),
            (3, 40, 200, 3.0, -0.5, 2, 0, 0, 1, 1, "rent", "a", "North ", 3, 0, 1),
            (3, 50, 9_000_000_000, 7.0, -0.25, 9, 4, 1, 1, 0, "rent", "b", "", 3, 1, 1),
            (5, 60, 150, 1.0, 0.25, 1, 0, 1, 1, 1, "own", "a", "North", 3, 0, 1),
            (
                None,
                None,
                None,
                NAN,
                NAN,
                None,
                None,
                None,
                None,
                None,
                None,
                None,
                None,
                None,
                1,
                1,
            ),
            (4, 35, 120, None, 2.0, 3, 1, 0, 1, 1, "rent", "c", "South", 3, None, 1),
            (
                None,
                45,
                130,
                2.0,
                None,
                0,
                0,
                0,
                1,
                1,
                "unseen",
                "a",
                "South",
                3,
                None,
                0,
            ),
        ],
        start=1,
    )
]


def make_offer(
    offer_id, price=500_000, body="Седан-хардтоп", brand="ALFA", **overrides
) -> dict:
    """Build a complete offer, with top-level fields replaced by ``overrides``."""
    return {
        "id": offer_id,
        "color_hex": "040001",
        "description": 'Автокредит, "ТОРГ"\\ \r\nи\nещё\r ' + "я" * 200,
        "lk_summary": f"2.0 AT (150{NBSP}л.с.), седан, передний, чистый{NBSP}бензин ",
        "additional_info": {"hidden": False},
        "state": {"mileage": 3_000_000_000},
        "price_info": {"currency": "RUR", "RUR": price},
        "documents": {
            "year": 2015,
            "owners_number": 2,
            "pts": "DUPLICATE",
            "custom_cleared": False,
            "purchase_date": {"year": 2018, "month": 7},
        },
        "vehicle_info": {
            "mark_info": {"code": brand, "name": "Alfa-Two motor"},
            "model_info": {"name": "Seven", "code": "007"},
            "vendor": "EASTERN",
            "steering_wheel": "RIGHT",
            "super_gen": {"id": "g1", "year_from": 2012},
            "configuration": {
                "human_name": body,
                "body_type": "SEDAN",
                "doors_count": 4,
            },
            "tech_param": {
                "human_name": f" 12.05hyb{NBSP}AT",
                "power": 150,
                "transmission": "ROBOT",
            },
            "equipment": {"tow-hook": True, "abs": False},
        },
    } | overrides


def make_page_body(*offers, announced=5, **json_options) -> str:
    return json.dumps(
        {"offers": offers, "pagination": {"page": 1, "total_offers_count": announced}},
        **json_options,
    )


_WRONG_TYPES = {
    "color_hex": 40001,
    "description": {"text": "nested"},
    "state": [],
    "price_info": {"currency": "EUR", "RUR": "100"},
    "additional_info": {"hidden": "false"},
    "documents": {
        "year": "2015",
        "owners_number": 9,
        "custom_cleared": 1,
        "purchase_date": "давно",
    },
    "vehicle_info": {
        "configuration": "sedan",
        "equipment": [],
        "tech_param": {"power": 2**40, "human_name": " "},
    },
}
UNPARSEABLE_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '{"status": "ERROR"}',
    '{"offers": null}',
    '{"offers": {"id": "x"}}',
    '{"offers": "[]"}',
    "{'offers': []}",
    f"[{make_page_body(make_offer('x'))}]",
    make_page_body(make_offer("x"))[:-1],
    make_page_body(make_offer("x")) + "}",
    make_page_body(make_offer("x")) + " trailing",
]
_PARTIAL_DATE_OFFERS = [
    make_offer(
        f"d{i}",
        100_000 * i,
        documents={"year": 2000 + i, "purchase_date": purchase_date},
    )
    for i, purchase_date in enumerate(
        [{}, {"year": 2020}, {"year": 0, "month": 3}, None], start=1
    )
]
_PARSEABLE_PAGES = [
    (
        "2020-12-05",
        1,
        make_page_body(
            make_offer("a"),
            make_offer("a", 400_000),
            make_offer("b", 0, "ХЭТЧБЕК 5 дв. седан"),
            indent=1,
        ),
    ),
    (
        "2020-12-01",
        1,
        make_page_body(
            make_offer("a", 900_000),
            make_offer(None, 250_000.5, brand="beta"),
            announced=7,
            ensure_ascii=False,
        ),
    ),
    (
        "2020-12-05",
        2,
        make_page_body(
            make_offer("b", additional_info={"hidden": True}),
            make_offer("c", **_WRONG_TYPES),
            announced="9",
        ),
    ),
    (
        "2020-12-06",
        3,
        make_page_body(
            None,
            7,
            [],
            {},
            make_offer(7, body="Лимузин", description="", lk_summary="one"),
        ),
    ),
    ("2020-12-06", 4, make_page_body(*_PARTIAL_DATE_OFFERS)),
    ("2020-12-06", 5, make_page_body()),
]
OFFER_PAGES = [
    *(
        (page_id, 1, "ALFA", "007", page_no, at(fetched_at), body)
        for page_id, (fetched_at, page_no, body) in enumerate(_PARSEABLE_PAGES, start=1)
    ),
    *(
        (
            page_id,
            1 + page_id % 2,
            "ALFA" if page_id % 3 else "LOST",
            "007",
            1,
            at("2020-12-09"),
            body,
        )
        for page_id, body in enumerate(UNPARSEABLE_BODIES, start=100)
    ),
]
CARS_TO_SCORE = add_row_ids(
    "sell_id",
    [
        {
            "body_type": ".",
            "brand": "ALFA",
            "description": "я" * 199,
            "ownership": "3 года и 2 месяца",
            "mileage": 0,
        },
        {
            "body_type": "Хэтчбек 5 дв.",
            "brand": "ALFA",
            "description": "😀" * 200,
            "ownership": f"8{NBSP}месяцев",
        },
        {
            "body_type": "седан",
            "brand": "BETA",
            "description": "",
            "ownership": "11 лет",
            "engine_power": "150 N12",
            "trim_name": "2.0 AT",
            "mileage": 10,
            "model_date": 2000,
            "number_of_doors": 4,
            "production_date": 2001,
        },
        {
            "body_type": "седан-хардтоп",
            "description": "У ДИЛЕРА " * 30,
            "ownership": "давно",
            "trim_name": "Electro HYB",
            "engine_power": "undefined N12",
            "mileage": 40,
            "model_date": 2010,
            "number_of_doors": 4,
            "owners": "3 или более",
        },
        {},
    ],
)

TABLES = {
    "shop_users": SHOP_USERS,
    "addresses": ADDRESSES,
    "geo_places": GEO_PLACES,
    "ip_ranges": IP_RANGES,
    "carts": CARTS,
    "movies": MOVIES,
    "restaurants": RESTAURANTS,
    "gazetteer": GAZETTEER,
    "lexicon_lines": LEXICON_LINES,
    "credit_applications": CREDIT_APPLICATIONS,
    "offer_pages": OFFER_PAGES,
    "cars_to_score": CARS_TO_SCORE,
}
