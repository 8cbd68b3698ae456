"""Relational building blocks shared by the pipelines.

All of them are lazy DataFrame transformations.  The "latest row per key"
operator is written as a grouped ``max`` over a struct rather than a window:
the aggregation is partial, so a key holding a large share of the rows is
reduced on the map side before the shuffle instead of landing whole in one
task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.values import _col


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the greatest by ``order`` (NULL lowest), remaining columns breaking ties.

    ``order`` are expressions compared left to right, largest wins.  Exact
    repeats count once.  The output holds ``columns`` (default: all of ``df``).
    """
    columns = list(columns or df.columns)
    payload = [c for c in df.columns if c not in keys]
    order_fields = [(_col(o)).alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*order_fields, *[F.col(c) for c in payload]).alias("_m")
    best = df.groupBy(*keys).agg(F.max(packed).alias("_m"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"_m.{c}").alias(c) for c in payload]).select(*columns)


def join_spread(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_keys: DataFrame,
                rows_per_share: int = 200_000) -> DataFrame:
    """Inner join on ``left_key = right_key`` that deals the work of frequent keys over many tasks.

    A key with many rows on both sides gives their product, all in one task, even where
    its input is small.  Such a key gets one share for every ``rows_per_share`` joined rows:
    its left rows are dealt over the shares by their hash, its right rows go to each share.
    ``left_keys`` holds one column, the keys that the rows of ``left`` come from; it need not
    have their exact number, as it only decides how many shares there are.
    """
    many = (left_keys.toDF("_key").groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
            .join(right.groupBy(F.col(right_key).alias("_key")).agg(F.count(F.lit(1)).alias("_m")), "_key")
            .select("_key", F.ceil(F.col("_n") * F.col("_m") / rows_per_share).alias("_shares"))
            .where(F.col("_shares") > 1))
    # Every key here stands for more than rows_per_share joined rows, so there are few.
    many = F.broadcast(many)
    shares = F.coalesce(F.col("_shares"), F.lit(1))
    dealt = (left.join(many, F.col(left_key) == F.col("_key"), "left")
             .withColumn("_left_share", F.pmod(F.xxhash64(*left.columns), shares)).drop("_key", "_shares"))
    copied = (right.join(many, F.col(right_key) == F.col("_key"), "left")
              .withColumn("_right_share", F.explode(F.sequence(F.lit(0).cast("bigint"), shares - 1))).drop("_key", "_shares"))
    on = (F.col(left_key) == F.col(right_key)) & (F.col("_left_share") == F.col("_right_share"))
    return dealt.join(copied, on).drop("_left_share", "_right_share")


def rank_top(df: DataFrame, order: Sequence[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """Ranks 1..n of a global order (a top-k report); ``order`` must be unique."""
    w = Window.orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def top_k(df: DataFrame, order: Sequence[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of a unique global order, numbered from 1.

    ``orderBy().limit()`` becomes a TakeOrderedAndProject: each partition
    keeps its own n best rows and only those reach the final merge.
    """
    best = df.orderBy(*order).limit(n)
    return rank_top(best, order, n, rank_name)


def position_by(df: DataFrame, order: Sequence[Column], name: str = "position",
                partition: Sequence[str] = ()) -> DataFrame:
    """Number rows from 1 in ``order`` (within ``partition`` when given)."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union-all aligned by name; a column missing on one side is NULL there."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def union_common(existing: DataFrame, batch: DataFrame, existing_empty: bool, batch_empty: bool) -> DataFrame:
    """Union-all over the columns both sides share, sorted by name.

    If one side is empty the other is returned whole; with no shared column,
    the batch alone.  The emptiness flags come from the caller, which knows
    them from its own metadata or a cheap ``isEmpty`` probe.
    """
    if existing_empty:
        return batch
    if batch_empty:
        return existing
    common = sorted(set(existing.columns) & set(batch.columns))
    if not common:
        return batch
    return existing.select(*common).unionByName(batch.select(*common))


def conform_columns(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Add each missing expected column as NULL text; extra columns are kept."""
    present = set(df.columns)
    missing = {c: F.lit(None).cast("string") for c in expected if c not in present}
    return df.withColumns(missing) if missing else df


def project_available(df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """The candidate columns that exist, in candidate order."""
    present = set(df.columns)
    return df.select(*[c for c in candidates if c in present])


def effective_at(start: Column, end: Column, as_of: Column) -> Column:
    """``start <= as_of`` and (``end`` NULL or ``end >= as_of``): both ends inclusive."""
    return (start <= as_of) & (end.isNull() | (end >= as_of))


def where_flags(**flags: str) -> Column:
    """Exact equality tests on T/F text flags, joined by AND; NULL fails."""
    cond = F.lit(True)
    for name, value in flags.items():
        cond = cond & F.coalesce(F.col(name) == F.lit(value), F.lit(False))
    return cond


def any_nonzero(*cols) -> Column:
    """True when any column is a non-zero number (NULL counts as not non-zero)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(_col(c) != 0, F.lit(False))
    return cond


def not_in(fact: DataFrame, fk: str, dim_keys: DataFrame, pk: str, dim_empty: bool) -> DataFrame:
    """Fact rows whose ``fk`` is not among ``dim_keys[pk]``, with SQL ``NOT IN`` semantics.

    A NULL foreign key is reported only when the dimension has no rows.
    Written as a left anti join, so a large dimension is shuffled rather than
    broadcast whole.
    """
    keys = dim_keys.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    missing = fact.join(keys, fact[fk] == keys["_pk"], "left_anti")
    return missing if dim_empty else missing.where(F.col(fk).isNotNull())


def with_lookup(df: DataFrame, fk: str, lookup: DataFrame, lookup_key: str, value: str, alias: str) -> DataFrame:
    """Left join of a display value from a lookup with a unique key; no match gives NULL."""
    lk = lookup.select(F.col(lookup_key).alias("_lk"), F.col(value).alias(alias))
    return df.join(lk, df[fk] == lk["_lk"], "left").drop("_lk")


def money_sum(c) -> Column:
    """Sum of a money or quantity column.

    Values that a decimal of ten places holds are added exactly, so their sum does
    not depend on the order the rows arrive in; very large and very small ones are
    added as doubles.
    """
    value = _col(c).cast("double")
    decimal = F.when(F.abs(value) < 1e18, value.cast("decimal(38,10)"))
    held = F.coalesce(F.abs(value - decimal.cast("double")) <= F.abs(value) * 1e-12, F.lit(False))
    exact, rest = F.sum(F.when(held, decimal)).cast("double"), F.sum(F.when(~held, value))
    return F.coalesce(exact + rest, exact, rest)
