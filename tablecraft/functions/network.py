"""Expressions for IP addresses and phone numbers."""

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

from tablecraft.functions.columns import ColumnLike, column
from tablecraft.functions.text import is_full_match

IPV4_BITS = 32

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"


def ipv4_to_number(address: ColumnLike) -> Column:
    """Convert a dotted IPv4 address to an integer (``1.2.3.4`` becomes 16909060); invalid input yields null."""
    address = column(address)
    octets = [
        substring_index(substring_index(address, ".", position), ".", -1).try_cast(
            "long"
        )
        for position in (1, 2, 3, 4)
    ]
    number = reduce(lambda acc, octet: acc * 256 + octet, octets)
    return when(is_full_match(address, r"\.".join([_OCTET] * 4)), number)


def has_dialling_prefix(phone: ColumnLike, prefixes: Iterable[str]) -> Column:
    """Check whether the phone number consists of one of the prefixes followed only by digits."""
    return is_full_match(phone, f"(?:{'|'.join(map(re.escape, prefixes))})[0-9]+")
