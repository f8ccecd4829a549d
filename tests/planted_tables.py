"""The edge-case tables, extended with synthetic rows that follow known patterns for the models to learn."""

import random
from datetime import date, datetime

from tests import awkward_tables
from tests.awkward_tables import make_offer, make_page_body

FIRST_KEY = 1000
CITY_SIZES = {"Porto": 4000, "Twin": 60, "Ghost": 500, "Uncharted": 900}
NEW_PRICES = {"MINI": 600_000, "MIDI": 1_500_000, "MAXI": 4_000_000}

rng = random.Random(1)


def drop_random_fields(row: dict) -> dict:
    return {name: value for name, value in row.items() if rng.random() > 0.03}


def restaurant(key: int) -> dict:
    """Generate a restaurant whose rating decreases as its rank number, normalized by city size, increases."""
    city = rng.choice(list(CITY_SIZES))
    relative_rank = rng.random()
    is_train = int(key % 6 > 0)
    fields = {
        "restaurant_id": f"chain {rng.randrange(200)}",
        "id_ta": f"venue {key}",
        "city": city,
        "cuisine_style": str(
            rng.sample(["Grill", "Café", "Tea Room"], rng.randrange(3))
        ),
        "ranking": 1.0 + int(relative_rank * CITY_SIZES[city]),
        "review_count": rng.randrange(100),
        "rating": 5 - int(relative_rank * 7 + rng.random()) / 2 if is_train else None,
    }
    return drop_random_fields(fields) | {"row_id": key, "is_train": is_train}


def application(key: int) -> dict:
    """Generate a credit application whose income increases with education.

    Default risk depends on the bureau score and two features it does not capture: ``steady_job`` and ``work_type``.
    """
    education = rng.randint(1, 5)
    score = rng.gauss(-1, 1)
    steady_job = rng.randrange(2)
    work_type = rng.choice(["office", "casual"])
    is_train = int(key % 6 > 0)
    risk = score - 1.5 * steady_job + (work_type == "casual") + rng.gauss(0, 1)
    fields = {
        "app_date": date(2019, rng.randint(1, 12), 1),
        "education": education,
        "age": rng.randint(20, 70),
        "income": int(10_000 * 1.8**education * rng.lognormvariate(0, 0.2)),
        "balance": rng.gauss(500, 900),
        "bureau_score": score,
        "bureau_requests": max(0, int(score + rng.gauss(3, 1))),
        "declined_count": max(0, int(score + rng.gauss(2, 1))),
        "steady_job": steady_job,
        "work_type": work_type,
        "defaulted": int(risk > 0) if is_train else None,
    }
    return drop_random_fields(fields) | {"client_id": key, "is_train": is_train}


def priced_offer(key: int) -> dict:
    """Generate a car offer that depreciates 10% a year from its model's new price, regardless of document details."""
    model = rng.choice(list(NEW_PRICES))
    year = rng.randint(2010, 2020)
    price = int(NEW_PRICES[model] * 0.9 ** (2020 - year) * rng.lognormvariate(0, 0.1))
    offer = make_offer(
        f"offer {key}",
        price,
        color_hex=rng.choice(["040001", "FAFBFB"]),
        description="",
    )
    offer["documents"] = rng.choice([offer["documents"], {}]) | {"year": year}
    offer["vehicle_info"]["model_info"]["code"] = model
    offer["vehicle_info"]["configuration"]["doors_count"] = rng.choice([3, 5])
    return offer


def offer_page(key: int) -> tuple:
    return (
        key,
        key,
        "ALFA",
        "ANY",
        1,
        datetime(2020, 12, 20),
        make_page_body(*map(priced_offer, range(key * 20, key * 20 + 20))),
    )


def car(key: int) -> dict:
    fields = {
        "brand": "ALFA",
        "model_name": rng.choice(list(NEW_PRICES)),
        "production_date": rng.randint(2010, 2020),
    }
    return drop_random_fields(fields) | {"sell_id": key}


_ADDED_ROWS = {
    "restaurants": (restaurant, 500),
    "credit_applications": (application, 900),
    "offer_pages": (offer_page, 20),
    "cars_to_score": (car, 60),
}
TABLES = awkward_tables.TABLES | {
    name: [
        *awkward_tables.TABLES[name],
        *map(make_row, range(FIRST_KEY, FIRST_KEY + row_count)),
    ]
    for name, (make_row, row_count) in _ADDED_ROWS.items()
}
