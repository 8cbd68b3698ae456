"""Type-2 slowly changing dimension merge.

Staged rows carry a batch time in ``record_start_ts``; all rows of a batch
share it.  Applying batches in time order to a dimension follows these rules:

* within a batch only the greatest ``seq`` per key counts (repeats once);
* an exact ``U`` or ``D`` closes the key's active versions whose end lies
  after the batch time: end = batch time - 1 second, ``active_flag`` 0,
  everything else (their own ``cdc_operation`` included) kept;
* an exact ``I`` or ``U`` then inserts the staged row as a new active
  version, even for a key never seen; any other operation changes nothing.

Because an active version can only be closed by the next ``U``/``D`` of its
key, any number of pending batches can be applied in one pass: a version's
end is the time of the first later ``U``/``D`` of its key.  That is one
partial aggregation (latest row per key and batch, which also tames hot
keys) and one window per key whose size is bounded by the number of
batches, not by the number of changes.  Existing closed history is passed
through untouched; only active versions meet the batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.operators.relational import latest_per_key

OPEN_END = "TIMESTAMP_NTZ'9999-12-31 00:00:00'"
CLOSING_OPS = ("U", "D")
INSERTING_OPS = ("I", "U")


def open_end():
    return F.expr(OPEN_END)


def one_second_before(c):
    return c - F.expr("INTERVAL 1 SECOND")


def latest_staged(staged: DataFrame, key: str, seq: str = "seq", start: str = "record_start_ts") -> DataFrame:
    """Greatest ``seq`` per key within each batch; exact repeats count once."""
    return latest_per_key(staged, [key, start], [F.col(seq)])


def scd2_merge(dim: DataFrame, staged: DataFrame, key: str, columns: Sequence[str], seq: str = "seq",
               op: str = "cdc_operation", start: str = "record_start_ts", end: str = "record_end_ts",
               flag: str = "active_flag") -> DataFrame:
    """The dimension after applying every batch of ``staged`` in time order.

    ``staged`` batches must all be later than the versions already in ``dim``.
    ``columns`` is the dimension's column list, in output order.
    """
    latest = latest_staged(staged, key, seq, start)
    events = latest.where(F.col(op).isin(*CLOSING_OPS, *INSERTING_OPS))

    later = Window.partitionBy(key).orderBy(start).rowsBetween(1, Window.unboundedFollowing)
    next_close = F.min(F.when(F.col(op).isin(*CLOSING_OPS), F.col(start))).over(later)
    new_versions = (
        events.withColumn("_close", next_close)
        .where(F.col(op).isin(*INSERTING_OPS))
        .withColumn(end, F.coalesce(one_second_before(F.col("_close")), open_end()))
        .withColumn(flag, F.when(F.col("_close").isNull(), F.lit(1)).otherwise(F.lit(0)))
        .select(*columns)
    )

    first_close = (events.where(F.col(op).isin(*CLOSING_OPS))
                   .groupBy(F.col(key).alias("_key")).agg(F.min(start).alias("_close")))
    closed_history = dim.where(~F.coalesce(F.col(flag) == 1, F.lit(False)))
    active = dim.where(F.col(flag) == 1).join(first_close, F.col(key) == F.col("_key"), "left")
    closes = F.col("_close").isNotNull() & (F.col(end) > F.col("_close"))
    active = active.select(*[
        F.when(closes, one_second_before(F.col("_close"))).otherwise(F.col(end)).alias(end) if c == end
        else F.when(closes, F.lit(0)).otherwise(F.col(flag)).alias(flag) if c == flag
        else F.col(c)
        for c in columns
    ])
    return closed_history.select(*columns).unionByName(active).unionByName(new_versions)


def merge_undated(dim: DataFrame, staged: DataFrame, key: str, columns: Sequence[str], seq: str = "seq",
                  op: str = "cdc_operation", start: str = "record_start_ts", end: str = "record_end_ts",
                  flag: str = "active_flag") -> DataFrame:
    """The dimension after changes whose batch time is unknown (NULL ``record_start_ts``).

    They count as older than all others: the newest such change of a key takes the place of
    the key's version with unknown start, and ends where the first known change closed it.
    """
    late = latest_staged(staged, key, seq, start).where(F.col(op).isin(*CLOSING_OPS, *INSERTING_OPS))
    closings = F.least(F.when(F.col(op).isin(*CLOSING_OPS), F.col(start)),
                       F.when(F.col(flag) == 0, F.col(end) + F.expr("INTERVAL 1 SECOND")))
    first_close = dim.groupBy(F.col(key).alias("_key")).agg(F.min(closings).alias("_close"))
    versions = (late.where(F.col(op).isin(*INSERTING_OPS))
                .join(first_close, F.col(key) == F.col("_key"), "left")
                .withColumn(end, F.coalesce(one_second_before(F.col("_close")), open_end()))
                .withColumn(flag, F.when(F.col("_close").isNull(), F.lit(1)).otherwise(F.lit(0))))
    replaced = dim.where(F.col(start).isNull()).join(late.select(key), key, "left_anti")
    return (dim.where(F.col(start).isNotNull()).select(*columns)
            .unionByName(replaced.select(*columns)).unionByName(versions.select(*columns)))


def latest_versions(dim: DataFrame, key: str, start: str = "record_start_ts") -> DataFrame:
    """The version with the latest start per key, active or not."""
    return latest_per_key(dim, [key], [F.col(start)])


def versions_as_of(dim: DataFrame, as_of, start: str = "record_start_ts", end: str = "record_end_ts") -> DataFrame:
    """Versions in effect at ``as_of``; both ends inclusive, a NULL end is open."""
    moment = F.lit(as_of) if not hasattr(as_of, "alias") else as_of
    return dim.where((F.col(start) <= moment) & (F.col(end).isNull() | (F.col(end) >= moment)))
