"""Text cleaning and tolerant parsing of report-style cells.

Spark has no Unicode normalisation function, so accents are removed with
``translate`` over a table that is built from Python's Unicode data.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every letter that Unicode composes of another single letter and accents, with that letter.
_PLAIN = {c: plain for c in map(chr, range(0xC0, 0x2000)) if c.isalpha()
          and len(plain := "".join(x for x in unicodedata.normalize("NFD", c) if not unicodedata.combining(x))) == 1 and plain != c}
_FROM = "".join(_PLAIN)
_TO = "".join(_PLAIN.values())

# The characters with the Unicode White_Space property (tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space).
WHITE_SPACE = ("\t\n\u000b\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
               "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
_RUN_WS = r"(?U)\s+"
_DASHES = "–—"  # en dash, em dash

# A plain decimal number once commas are read as decimal points.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_YEAR_CELL = r"^[0-9]{4}(\.0)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding Unicode white space (a plain character trim, no regular expression)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def clean_name(c) -> Column:
    """Dashes to spaces, runs of white space to one space, trimmed; case and accents kept."""
    spaced = F.translate(_col(c), _DASHES, "  ")
    return F.regexp_replace(strip_ws(spaced), _RUN_WS, " ")


def strip_accents(c) -> Column:
    """Replace accented letters by their plain letter and drop combining accents."""
    return F.regexp_replace(F.translate(_col(c), _FROM, _TO), r"\p{Mn}+", "")


def fold_key(c) -> Column:
    """Matching key of a name: cleaned, lower case, without accents."""
    return strip_accents(F.lower(clean_name(c)))


def parse_measure(c, zero_is_null: bool = True) -> Column:
    """Parse a report cell as a number, reading a comma as the decimal point.

    Blank, non-numeric and (by default) zero cells give null, so such cells
    produce no observation.
    """
    text = F.translate(strip_ws(c), ",", ".")
    value = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    if zero_is_null:
        value = F.when(value != 0, value)
    return value


def is_year_cell(c) -> Column:
    """True for four digits with an optional ``.0``, after trimming."""
    return F.coalesce(strip_ws(c).rlike(_YEAR_CELL), F.lit(False))


def year_of_cell(c) -> Column:
    """The year held by a year cell, else null."""
    return F.when(is_year_cell(c), F.substring(strip_ws(c), 1, 4).cast("int"))
