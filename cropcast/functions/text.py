"""Site-name expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad to hair space, line separator, paragraph separator, narrow
# no-break space, medium mathematical space, ideographic space.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A layer label embeds the site between 'unida_' and '_<tile>_<band>'.
LAYER_NAME_PATTERN = r"unida_(.+?)_[0-9]+_[0-9]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same Unicode White_Space characters as WHITESPACE_CLASS, as one string.
WHITESPACE_CHARS = "".join(chr(c) for c in (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000))


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim,
    no regular expression)."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def recover_site_name(c) -> Column:
    """Site name from an NDVI layer label.

    The shortest name after 'unida_' that is followed by two numeric
    fields, or the whole label when there is none; underscores become
    spaces and surrounding white space is removed.
    """
    c = _col(c)
    found = F.regexp_extract(c, LAYER_NAME_PATTERN, 1)
    name = F.when(found == "", c).otherwise(found)
    return strip_ws(F.regexp_replace(name, "_", " "))


def site_key(c) -> Column:
    """Case-insensitive join key: stripped and lower-cased."""
    return F.lower(strip_ws(c))
