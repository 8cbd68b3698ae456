"""Lenient typing of landed text values.

Landed ERP rows hold every value as text, with missing values spelled several
ways and dates mostly day-first.  These column functions turn such text into
typed values without raising under ANSI mode: every parse is guarded by a
pattern and done with a ``try_*`` function, so bad input gives NULL.  All of
them are plain Catalyst expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() defines it: ASCII space and
# controls \t \n \v \f \r, file/group/record/unit separators, NEL, NBSP, the
# Ogham space mark, the en quad to hair space block, line and paragraph
# separators, narrow NBSP, medium mathematical space and the ideographic space.
WS_CLASS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# The same characters as one text: trimming by it costs far less than by a pattern.
WHITE_SPACE = "".join(map(chr, (*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))

# Texts that the extractor writes for a missing value.
NULL_TOKENS = ("null", "nan")

# Boolean spellings accepted when typing (compared trimmed and lower-cased).
TRUE_TOKENS = ("t", "true", "y", "yes", "1", "si", "verdadero")
FALSE_TOKENS = ("f", "false", "n", "no", "0", "falso")

# The four date layouts a landed date may use: pattern and parse format.
DATE_LAYOUTS = (
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "d-M-yyyy"),
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
)

INTEGER_PATTERN = r"^[+-]?\d+(\.\d*)?$"
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode white space (tabs included) from both ends."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c) -> Column:
    """True when the text is empty or only white space; NULL stays NULL."""
    return strip_ws(c) == ""


def is_null_like(c) -> Column:
    """True for a real NULL, blank text, or one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | is_blank(c) | c.isin(*NULL_TOKENS)


def parse_date(c) -> Column:
    """A real calendar day written d/M/yyyy, d-M-yyyy, yyyy-M-d or yyyy/M/d, else NULL."""
    return stripped_date(strip_ws(c))


def stripped_date(s: Column) -> Column:
    """As :func:`parse_date`, for text without white space around it.

    All layouts have eight to ten characters; other texts are told apart without a pattern.
    """
    expr = None
    for pattern, fmt in DATE_LAYOUTS:
        branch = F.try_to_date(s, fmt)
        expr = F.when(s.rlike(pattern), branch) if expr is None else expr.when(s.rlike(pattern), branch)
    return F.when(F.length(s).between(8, 10) & (s.contains("/") | s.contains("-")), expr)


def parse_day_first(c) -> Column:
    """The strict day-first reading ``dd/MM/yyyy`` alone (no other layout)."""
    s = _col(c)
    return F.when(s.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(s, "dd/MM/yyyy"))


def to_double(c) -> Column:
    """A finite number written as a decimal or in E-notation, else NULL."""
    return stripped_double(strip_ws(c))


def stripped_double(s: Column) -> Column:
    """As :func:`to_double`, for text without white space around it."""
    return F.when(is_stripped_number(s), s.try_cast("double"))


def is_stripped_number(s: Column) -> Column:
    """Whether text without white space around it is a finite number; NULL for NULL.

    Numbers sort from ``+`` to before ``:``, so words are told apart without the pattern.
    """
    written = (s >= "+") & (s < ":") & s.rlike(NUMBER_PATTERN)
    return written & F.coalesce(F.abs(s.try_cast("double")) < F.lit(float("inf")), F.lit(False))


def _to_integral(c, type_name: str) -> Column:
    s = strip_ws(c)
    whole = F.regexp_extract(s, r"^([+-]?\d+)", 1)
    return F.when(s.rlike(INTEGER_PATTERN), whole.try_cast(type_name))


def to_bigint(c) -> Column:
    """Sign, digits and an optional plain fraction, truncated toward zero; NULL outside 64 bits."""
    return _to_integral(c, "bigint")


def to_int(c) -> Column:
    """As :func:`to_bigint`, for 32-bit integers."""
    return _to_integral(c, "int")


def to_boolean(c) -> Column:
    """The listed true and false spellings, trimmed and case-insensitive, else NULL."""
    s = F.lower(strip_ws(c))
    return F.when(s.isin(*TRUE_TOKENS), F.lit(True)).when(s.isin(*FALSE_TOKENS), F.lit(False))


def to_text(c) -> Column:
    """Text kept as stored, blanks included; only the missing-value tokens become NULL."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def plain_number(c) -> Column:
    """A double as the shortest decimal that reads back the same, without exponent or trailing zeros."""
    number = _col(c)
    text = number.cast("string")
    plain = []
    for places in (18, 1):
        decimal = text.try_cast(f"decimal(38,{places})")
        digits = F.regexp_replace(decimal.cast("string"), r"(\.\d*?)0+$", "$1")
        plain.append(F.when(decimal.cast("double") == number, F.regexp_replace(digits, r"\.$", "")))
    return F.coalesce(*plain, text)


CASTERS = {
    "bigint": to_bigint,
    "long": to_bigint,
    "int": to_int,
    "double": to_double,
    "boolean": to_boolean,
    "date": parse_date,
    "string": to_text,
}


def cast_as(c, type_name: str) -> Column:
    """Type one text column by name of its silver type."""
    caster = CASTERS.get(type_name.lower())
    if caster is None:
        return _col(c)
    return caster(c)


# The same day reading in DuckDB SQL, for the reference queries kept beside
# the jobs; ``{x}`` stands for the text expression.
READABLE_DATE_SQL = (
    "(CASE WHEN regexp_full_match(trim({x}), '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
    "THEN try_strptime(trim({x}), '%d/%m/%Y')::DATE "
    "WHEN regexp_full_match(trim({x}), '\\d{{1,2}}-\\d{{1,2}}-\\d{{4}}') "
    "THEN try_strptime(trim({x}), '%d-%m-%Y')::DATE "
    "WHEN regexp_full_match(trim({x}), '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') "
    "THEN try_strptime(trim({x}), '%Y-%m-%d')::DATE "
    "WHEN regexp_full_match(trim({x}), '\\d{{4}}/\\d{{1,2}}/\\d{{1,2}}') "
    "THEN try_strptime(trim({x}), '%Y/%m/%d')::DATE END)"
)

# Numbers, whole numbers and flags read the same way in DuckDB SQL.
READABLE_NUMBER_SQL = ("(CASE WHEN regexp_full_match(trim({x}), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
                       "AND isfinite(try_cast(trim({x}) AS DOUBLE)) THEN try_cast(trim({x}) AS DOUBLE) END)")
READABLE_INTEGER_SQL = ("(CASE WHEN regexp_full_match(trim({x}), '[+-]?\\d+(\\.\\d*)?') "
                        "THEN try_cast(regexp_extract(trim({x}), '[+-]?\\d+') AS BIGINT) END)")
READABLE_FLAG_SQL = ("(CASE WHEN lower(trim({x})) IN ('t', 'true', 'y', 'yes', '1', 'si', 'verdadero') THEN TRUE "
                     "WHEN lower(trim({x})) IN ('f', 'false', 'n', 'no', '0', 'falso') THEN FALSE END)")
