"""The one-pass type-2 merge against applying the batches one at a time."""

from __future__ import annotations

import datetime as dt
import random

from strata.operators.scd2 import scd2_merge

COLUMNS = ["cdc_operation", "k", "v", "record_start_ts", "record_end_ts", "active_flag"]
OPEN = dt.datetime(9999, 12, 31)
SECOND = dt.timedelta(seconds=1)


def _sequential(dim, staged):
    """Apply batches in time order, one at a time, as the rules state."""
    dim = [dict(r) for r in dim]
    for start in sorted({r["record_start_ts"] for r in staged}):
        batch = [r for r in staged if r["record_start_ts"] == start]
        best = {}
        for r in batch:
            if r["k"] not in best or (r["seq"], r["cdc_operation"] or "", r["v"] or "") > (
                    best[r["k"]]["seq"], best[r["k"]]["cdc_operation"] or "", best[r["k"]]["v"] or ""):
                best[r["k"]] = r
        for k, r in best.items():
            if r["cdc_operation"] in ("U", "D"):
                for d in dim:
                    if d["k"] == k and d["active_flag"] == 1 and d["record_end_ts"] > start:
                        d["record_end_ts"], d["active_flag"] = start - SECOND, 0
            if r["cdc_operation"] in ("I", "U"):
                dim.append({"cdc_operation": r["cdc_operation"], "k": k, "v": r["v"], "record_start_ts": start,
                            "record_end_ts": OPEN, "active_flag": 1})
    return sorted(tuple(d[c] for c in COLUMNS) for d in dim)


def test_merge_matches_sequential_application(spark):
    rng = random.Random(11)
    base = dt.datetime(2025, 1, 1)
    existing = [{"cdc_operation": "I", "k": f"k{i}", "v": "old", "record_start_ts": base - dt.timedelta(days=3),
                 "record_end_ts": OPEN, "active_flag": 1} for i in range(6)]
    existing.append({"cdc_operation": "I", "k": "k0", "v": "older", "record_start_ts": base - dt.timedelta(days=9),
                     "record_end_ts": base - dt.timedelta(days=3) - SECOND, "active_flag": 0})
    staged = []
    for seq in range(300):
        key = "k0" if seq % 4 == 0 else f"k{rng.randint(0, 9)}"
        op = rng.choice(["I", "U", "D", "U", None, "X", "u"])
        staged.append({"seq": seq, "cdc_operation": op, "k": key, "v": f"v{seq}",
                       "record_start_ts": base + dt.timedelta(days=rng.randint(0, 8)),
                       "record_end_ts": OPEN, "active_flag": 1})
    staged += staged[:20]  # delivered twice
    ddl = ("cdc_operation string, k string, v string, record_start_ts timestamp_ntz, "
           "record_end_ts timestamp_ntz, active_flag int")
    dim_df = spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in existing], ddl)
    staged_df = spark.createDataFrame([(r["seq"], *[r[c] for c in COLUMNS]) for r in staged], "seq bigint, " + ddl)
    got = sorted(tuple(r) for r in scd2_merge(dim_df, staged_df, "k", COLUMNS).collect())
    assert got == _sequential(existing, staged)
