"""Seller-ID and white-space expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as Python's str.isspace defines it: the ASCII controls
# tab, LF, VT, FF, CR and 0x1C-0x1F, the space, NEL, no-break space, the
# Ogham space mark, the spaces U+2000 to U+200A, the line and paragraph
# separators, the narrow no-break space, the medium mathematical space and the
# ideographic (full-width) space U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)

# The same set as a Java regular-expression character class body.
WS_CLASS = "\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000"

# A plain decimal: digits, optionally followed by '.' and digits.
PLAIN_DECIMAL = "^[0-9]+(\\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c) -> Column:
    """True for NULL, empty or white-space-only text."""
    return F.coalesce(trim_ws(c) == F.lit(""), F.lit(True))


def empty_to_null(c) -> Column:
    c = _col(c)
    return F.when(c != F.lit(""), c)


def display_id(trimmed, suffix: str = "AP") -> Column:
    """Drop one trailing, case-sensitive suffix from an already trimmed ID."""
    t = _col(trimmed)
    return F.when(t.endswith(F.lit(suffix)), F.left(t, F.length(t) - F.lit(len(suffix)))).otherwise(t)


def loose_id_key(c) -> Column:
    """One key for IDs that are equal as text or as plain decimal numbers.

    The ID is trimmed. A plain decimal is reduced to its canonical form (no
    leading zeros in the integer part, no trailing zeros in the fraction), so
    '007', '7' and '7.0' share a key while '7a' keys as itself. The prefix keeps
    numeric and textual keys apart.
    """
    t = trim_ws(c)
    int_part = F.regexp_extract(t, "^([0-9]+)", 1)
    frac_part = F.regexp_extract(t, "^[0-9]+\\.([0-9]+)$", 1)
    int_norm = F.regexp_replace(int_part, "^0+(?=[0-9])", "")
    frac_norm = F.regexp_replace(frac_part, "0+$", "")
    numeric = F.concat(
        F.lit("n:"), int_norm, F.when(frac_norm != F.lit(""), F.concat(F.lit("."), frac_norm)).otherwise(F.lit(""))
    )
    return F.when(t.rlike(PLAIN_DECIMAL), numeric).when(t.isNotNull(), F.concat(F.lit("t:"), t))
