"""Address validation, escaping, URL encoding and query-string parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendorwatch.functions.ids import WS_CLASS, trim_ws


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# One '@', a non-empty local part, no white space, and a '.' in the domain that
# is neither its first nor its last character.
EMAIL_PATTERN = f"^[^@{WS_CLASS}]+@[^@{WS_CLASS}]+\\.[^@{WS_CLASS}]+\\z"


def is_valid_email(c) -> Column:
    """Validity of one address after trimming Unicode white space; NULL is invalid."""
    return F.coalesce(trim_ws(c).rlike(EMAIL_PATTERN), F.lit(False))


def split_addresses(c) -> Column:
    """Split an address list on every ','; NULL gives NULL (no pieces)."""
    return F.split(_col(c), ",", -1)


def valid_address_count(c) -> Column:
    """Number of valid pieces in a comma-separated list, duplicates included."""
    pieces = split_addresses(c)
    return F.coalesce(F.size(F.filter(pieces, lambda p: is_valid_email(p))), F.lit(0)).cast("int")


def html_escape(c) -> Column:
    """Escape text printed into HTML; '&' is replaced first."""
    c = F.coalesce(_col(c).cast("string"), F.lit(""))
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c


def uri_component(c) -> Column:
    """UTF-8 percent-encoding that leaves only A-Z a-z 0-9 - _ . ! ~ * ' ( ) as is."""
    e = F.url_encode(_col(c))
    for encoded, raw in (("+", "%20"), ("%21", "!"), ("%7E", "~"), ("%27", "'"), ("%28", "("), ("%29", ")")):
        e = F.replace(e, F.lit(encoded), F.lit(raw))
    return e


def query_param(query, key: str) -> Column:
    """The decoded value of the first occurrence of `key` in a raw query string.

    The query splits on '&' and each piece at its first '='; keys are
    case-sensitive, and only the first piece whose key equals `key` counts.
    '+' decodes to a space, then %XX as UTF-8. An empty value, a malformed
    escape or bytes that are not UTF-8 make the value absent (NULL).
    """
    # First piece whose key is exactly `key`: bare, or followed by '=' and a value up to the next '&'.
    pattern = "(?:^|&)" + re.escape(key) + "(?:=([^&]*))?(?:&|\\z)"
    raw = F.regexp_extract(_col(query), pattern, 1)
    decoded = F.try_url_decode(raw)
    # The decoder substitutes U+FFFD for byte sequences that are not UTF-8.
    bad_utf8 = F.contains(decoded, F.lit("\ufffd")) & ~F.contains(F.upper(raw), F.lit("%EF%BF%BD")) & ~F.contains(
        raw, F.lit("\ufffd")
    )
    return F.when(decoded.isNotNull() & (decoded != F.lit("")) & ~bad_utf8, decoded)
