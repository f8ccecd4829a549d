"""Market segmentation of users by address, phone number and last sign-in IP."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, lit, size

from tablecraft.functions.network import IPV4_BITS, has_dialling_prefix, ipv4_to_number
from tablecraft.operators.joins import lookup_join
from tablecraft.operators.ranges import RangeIndex
from tablecraft.session import run_concurrently


@dataclass(frozen=True)
class Market:
    """A country and its phone number prefixes."""

    country_code: str
    phone_prefixes: tuple[str, ...]


HOME_MARKET = Market("RU", ("73", "74", "78", "79"))
SIGNALS = ("by_address", "by_phone", "by_ip")


def build_country_index(ip_ranges: DataFrame) -> RangeIndex:
    """Build a range index for IP-to-country lookups."""
    return RangeIndex(ip_ranges, "ip_from", "ip_to", "country_code", IPV4_BITS)


def with_ip_countries(users: DataFrame, index: RangeIndex) -> DataFrame:
    """Add the last sign-in IP as ``ip_number`` and the ``country_codes`` whose ranges contain it."""
    users_with_ip = users.withColumn("ip_number", ipv4_to_number("last_sign_in_ip"))
    return index.with_labels(users_with_ip, "ip_number", "country_codes")


def find_residents(
    addresses: DataFrame, places: DataFrame, country_code: str
) -> DataFrame:
    """Return each distinct ``user_id`` with an address in the country, resolved through city and region."""
    matched_places = places.filter(
        (col("place_kind") == "country") & (col("country_code") == country_code)
    )
    for place_kind in ("region", "city"):
        parents = matched_places.select(col("id").alias("parent_id"))
        matched_places = places.filter(col("place_kind") == place_kind).join(
            parents, "parent_id", "left_semi"
        )
    matched_addresses = lookup_join(
        addresses,
        matched_places.select(col("id").alias("city_id")),
        "city_id",
        "left_semi",
    )
    return matched_addresses.select(col("addressable_id").alias("user_id")).distinct()


def segment_users(
    users: DataFrame,
    addresses: DataFrame,
    places: DataFrame,
    ip_ranges: DataFrame,
    market: Market = HOME_MARKET,
) -> DataFrame:
    """Return users keyed by ``user_id``, with a flag per signal and ``is_home`` set if any signal matches.

    One match is enough because no single signal covers all users. Missing or malformed signals are false.
    """
    home_ip_index, home_residents = run_concurrently(
        users.sparkSession,
        [
            lambda: build_country_index(
                ip_ranges.filter(col("country_code") == market.country_code)
            ),
            lambda: find_residents(addresses, places, market.country_code),
        ],
    )
    user_signals = with_ip_countries(users, home_ip_index).select(
        col("id").alias("user_id"),
        "created_at",
        col("phone").isNotNull().alias("has_phone"),
        has_dialling_prefix("phone", market.phone_prefixes).alias("by_phone"),
        (size("country_codes") > 0).alias("by_ip"),
    )
    return (
        user_signals.join(
            home_residents.withColumn("by_address", lit(True)), "user_id", "left"
        )
        .fillna({"by_address": False})
        .withColumn("is_home", greatest(*SIGNALS))
    )


def count_users_by_signal(segmented_users: DataFrame) -> DataFrame:
    """Count users in total, matched by each signal, matched by any signal, and with a foreign phone number."""
    return segmented_users.agg(
        count("*").alias("users"),
        *(count_if(signal).alias(signal) for signal in SIGNALS),
        count_if("is_home").alias("by_any"),
        count_if(col("has_phone") & ~col("by_phone")).alias("foreign_phone"),
    )
