"""Code-to-label mappings, fill values and keywords for the two listing sources."""

# Per-column mapping from crawled codes to the display labels used in cars_to_score.
DISPLAY_LABELS = {
    "color": {
        "040001": "чёрный",
        "EE1D19": "красный",
        "0000CC": "синий",
        "CACECB": "серебристый",
        "007F00": "зелёный",
        "FAFBFB": "белый",
        "97948F": "серый",
        "22A0F8": "голубой",
        "660099": "пурпурный",
        "200204": "коричневый",
        "C49648": "бежевый",
        "DEA522": "золотистый",
        "4A2197": "фиолетовый",
        "FFD600": "жёлтый",
        "FF8649": "оранжевый",
        "FFC0CB": "розовый",
    },
    "price_currency": {"RUR": "RUB"},
    "vehicle_transmission": {
        "AUTOMATIC": "автоматическая",
        "MECHANICAL": "механическая",
        "ROBOT": "роботизированная",
        "VARIATOR": "вариатор",
    },
    "owners": {
        1: "1\N{NO-BREAK SPACE}владелец",
        2: "2\N{NO-BREAK SPACE}владельца",
        3: "3 или более",
        4: "3 или более",
    },
    "title_doc": {"ORIGINAL": "Оригинал", "DUPLICATE": "Дубликат"},
    "wheel": {"LEFT": "Левый", "RIGHT": "Правый"},
    "customs": {True: "Растаможен", False: "Не растаможен"},
}

# Defaults for missing values: a car without owners is new, titles are mostly originals, and an electric
# car has no displacement.
FILL_VALUES = {"owners": "Новый", "title_doc": "Оригинал", "engine": 0.0}

# Lowercase substrings of a description that indicate the seller type.
PRIVATE_SELLER_KEYWORDS = ("торг", "не нуждаюсь")
SHOWROOM_KEYWORDS = (
    "traid-in",
    "трейд-ин",
    "дилер",
    "в кредит",
    "клиент",
    "без комис",
    "страховани",
    "в наличии",
    "выгодное пр",
    "автокредит",
)
# Showroom descriptions tend to be long, so one shorter than this also indicates a private seller.
SHORT_DESCRIPTION_LENGTH = 200
HYBRID_KEYWORD = "hyb"

# Russian stems of "year" and "month", used to parse the ownership duration.
YEAR_STEMS = "год|лет"
MONTH_STEMS = "месяц"
