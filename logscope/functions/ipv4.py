"""Dotted IPv4 text to and from its big-endian number."""

from __future__ import annotations

from collections.abc import Sequence
from ipaddress import IPv4Address

from pyspark.sql import Column
from pyspark.sql import functions as F

# One group of one to three ASCII digits with a value from 0 to 255
# (leading zeros allowed), and four such groups separated by dots.
OCTET_PATTERN = r"(?:[01]?[0-9]{1,2}|2[0-4][0-9]|25[0-5])"
IPV4_TEXT_PATTERN = rf"^{OCTET_PATTERN}\.{OCTET_PATTERN}\.{OCTET_PATTERN}\.{OCTET_PATTERN}\z"


def ipv4_number(ip: Column) -> Column:
    """Big-endian number of a dotted IPv4 address, or NULL when invalid.

    Valid means exactly four groups of 1-3 decimal digits, each 0-255.
    Leading zeros are decimal, so ``010.0.0.1`` is 167772161. Padding,
    a trailing dot, three groups, IPv6 text and letters all give NULL.
    """
    octets = [
        F.substring_index(ip, ".", 1),
        F.substring_index(F.substring_index(ip, ".", 2), ".", -1),
        F.substring_index(F.substring_index(ip, ".", 3), ".", -1),
        F.substring_index(ip, ".", -1),
    ]
    parts = [o.try_cast("long") for o in octets]
    number = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(ip.rlike(IPV4_TEXT_PATTERN), number)


def ipv4_text(number: Column) -> Column:
    """Canonical dotted form (no leading zeros) of an address number."""
    return F.concat_ws(
        ".",
        F.shiftright(number, 24).bitwiseAND(255).cast("string"),
        F.shiftright(number, 16).bitwiseAND(255).cast("string"),
        F.shiftright(number, 8).bitwiseAND(255).cast("string"),
        number.bitwiseAND(255).cast("string"),
    )


def ipv4_prefix16(number: Column) -> Column:
    """The ``a.b`` /16 prefix of an address number."""
    return F.concat_ws(
        ".",
        F.shiftright(number, 24).bitwiseAND(255).cast("string"),
        F.shiftright(number, 16).bitwiseAND(255).cast("string"),
    )


def holds_address(text: Column, addresses: Sequence[str]) -> Column:
    """Whether ``text`` holds one of the dotted ``addresses`` anywhere; false for NULL.

    Octets may have leading zeros up to three digits. A digit right before or
    after makes it another address.
    """
    found = F.lit(False)
    for address in addresses:
        octets = map(str, IPv4Address(address).packed)
        padded = (f"0{{0,{3 - len(octet)}}}{octet}" for octet in octets)
        found = found | text.rlike(r"(?<![0-9])" + r"\.".join(padded) + r"(?![0-9])")
    return F.coalesce(found, F.lit(False))
