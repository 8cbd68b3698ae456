"""Text helpers: cleaning for export, change hashes, name splitting, manifest lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.values import WS_CLASS, _col, strip_ws


def clean_text(c) -> Column:
    """Prepare free text for a line-oriented export.

    Each CR and each LF becomes one space; then a single left-to-right pass
    turns every pair of spaces into one (so four spaces become two and three
    become two); then Unicode white space, tabs included, is stripped from
    both ends.  NULL stays NULL.
    """
    s = F.translate(_col(c), "\r\n", "  ")
    s = F.regexp_replace(s, "  ", " ")
    return F.regexp_replace(s, f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def row_hash(*cols, sep: str = "") -> Column:
    """Lower-case hex SHA-256 of the columns' text joined by ``sep``; NULLs are skipped."""
    return F.sha2(F.concat_ws(sep, *[_col(c).cast("string") for c in cols]), 256)


def name_piece(c, index: int) -> Column:
    """Piece ``index`` of a name split at every single space; NULL when it does not exist."""
    return F.get(F.split(_col(c), " "), index)


def normalize_name(c) -> Column:
    """Table names compare lower-cased."""
    return F.lower(_col(c))


def split_pair(c) -> tuple[Column, Column]:
    """Split a ``"table","column"`` line at its first comma; strip spaces and double quotes."""
    parts = F.split(_col(c), ",", 2)
    return _unquote(F.get(parts, 0)), _unquote(F.get(parts, 1))


def _unquote(c: Column) -> Column:
    return F.regexp_replace(c, r'^[\s"]+|[\s"]+$', "")


def lower_contains_any(c, terms) -> Column:
    """Array of the lower-cased terms that the lower-cased text contains, sorted and distinct."""
    lowered = F.lower(_col(c))
    hits = [F.when(F.locate(t.lower(), lowered) > 0, F.lit(t.lower())) for t in terms]
    return F.array_sort(F.array_distinct(F.filter(F.array(*hits), lambda x: x.isNotNull())))


__all__ = ["clean_text", "row_hash", "name_piece", "normalize_name", "split_pair", "strip_ws", "lower_contains_any"]
