"""Value classes behind type inference.

A trimmed text value takes the first class that fits: a real calendar date,
a boolean spelling, an integer (a finite number written without ``.`` and
without an exponent), a double (any other finite number), else string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.values import NUMBER_PATTERN, _col, is_stripped_number, strip_ws, stripped_date, to_double

# Boolean spellings the vote recognises, compared lower-cased.  Upper-case
# ``T`` and ``F`` never match, because the value is lower-cased first.
VOTE_BOOLEAN_TOKENS = ("true", "false", "yes", "no", "y", "n", "1", "0", "si", "verdadero", "falso")
LONGEST_BOOLEAN = max(map(len, VOTE_BOOLEAN_TOKENS))

# Texts that a CSV reader treats as missing (the pandas default list).
CSV_MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

CLASSES = ("date", "boolean", "int", "double", "string")


def is_number(c) -> Column:
    """A finite number in decimal or E-notation (after trimming)."""
    return to_double(c).isNotNull()


def has_fraction_or_exponent(c) -> Column:
    s = _col(c)  # white space around it holds none of these
    return s.contains(".") | s.contains("e") | s.contains("E")


def classify_value(c) -> Column:
    """The first class of date, boolean, int, double, string that the trimmed value fits."""
    s = strip_ws(c)
    return class_of(s, is_stripped_number(s), has_fraction_or_exponent(s))


def class_of(s: Column, number: Column, fraction: Column) -> Column:
    """As :func:`classify_value`, for trimmed text known to be a ``number`` or not and to have a ``fraction`` or not."""
    return (
        F.when(stripped_date(s).isNotNull(), F.lit("date"))
        .when((F.length(s) <= LONGEST_BOOLEAN) & F.lower(s).isin(*VOTE_BOOLEAN_TOKENS), F.lit("boolean"))
        .when(number & ~fraction, F.lit("int"))
        .when(number, F.lit("double"))
        .otherwise(F.lit("string"))
    )


def is_vote_missing(c) -> Column:
    """Missing for the vote: real NULL, a CSV missing token, or blank after trimming."""
    c = _col(c)
    return c.isNull() | c.isin(*CSV_MISSING_TOKENS) | (strip_ws(c) == "")


__all__ = ["classify_value", "is_vote_missing", "is_number", "has_fraction_or_exponent", "CLASSES",
           "VOTE_BOOLEAN_TOKENS", "CSV_MISSING_TOKENS", "NUMBER_PATTERN"]
