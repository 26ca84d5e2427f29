"""Counting, ranking and winner selection, with ties, nulls and the plan shape.

History rows built here are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from voucherlab.operators.segmentation import (
    count_by_band,
    rank_by_band,
    segment_history,
    top_voucher_by_band,
    voucher_winners,
)
from voucherlab.operators.lookup import resolve_ties
from voucherlab.sources.tables import HISTORY_SCHEMA

SEG = "country_code string, voucher_amount double, frequent_segment int, recency_segment int"


def seg_rows(spark, groups):
    rows = []
    for country, band, amounts in groups:
        rows += [(country, a, band, 0) for a in amounts]
    return spark.createDataFrame(rows, SEG)


def test_winner_table_cases(spark):
    df = seg_rows(
        spark,
        [
            ("A", 0, [100.0, 100.0, 200.0]),
            ("B", 0, [100.0, 100.0, 200.0, 200.0, 300.0]),
            ("C", 0, [None, None, 100.0]),
            ("D", 0, [None, 100.0]),
            (None, 5, [7.0, 7.0, 8.0]),
        ],
    )
    top = sorted(
        (r.country_code or "", r.voucher_amount if r.voucher_amount is not None else -1.0)
        for r in top_voucher_by_band(df, "frequent_segment").collect()
    )
    assert top == [("", 7.0), ("A", 100.0), ("B", 100.0), ("B", 200.0), ("C", -1.0), ("D", -1.0), ("D", 100.0)]
    stacked = voucher_winners(df).where(F.col("segment_kind") == "frequent_segment")
    resolved = {(r.country_code, r.segment): r.voucher_amount for r in resolve_ties(stacked).collect()}
    assert resolved == {("A", 0): 100.0, ("B", 0): 100.0, ("C", 0): None, ("D", 0): 100.0, (None, 5): 7.0}


def test_rank_has_gaps(spark):
    df = seg_rows(spark, [("A", 0, [1.0, 1.0, 2.0, 2.0, 3.0])])
    ranks = sorted((r.voucher_amount, r.rank) for r in rank_by_band(count_by_band(df, "frequent_segment"), "frequent_segment").collect())
    assert ranks == [(1.0, 1), (2.0, 1), (3.0, 3)]


def test_segment_history_keeps_rows_and_prunes_columns(spark):
    rows = [
        ("2021-05-31 10:00:00", "Peru", "2021-05-01 23:00:00", "x", "12.0", 100.0),
        ("junk", None, None, None, None, None),
        ("2021-05-31 10:00:00", "Peru", "2021-05-31 10:00:00", "x", "4.5", 100.0),
        ("2021-05-31 10:00:00", "Peru", "2021-05-31 10:00:00", "x", "4.5", 100.0),
    ]
    df = spark.createDataFrame(rows, HISTORY_SCHEMA)
    out = segment_history(df).collect()
    assert len(out) == 4
    assert [(r.frequent_segment, r.recency_segment) for r in out] == [(5, 30), (-1, -1), (38, 0), (38, 0)]


def test_winner_plans_use_no_python_and_no_window(spark, sf_small):
    from voucherlab.plans import queries as q

    top = q.top_voucher_by_frequency(spark, sf_small)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    scan = q.segment_history(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "first_order_ts" not in scan.split("ReadSchema")[1].split("\n")[0]


def test_build_scans_history_once(spark, sf_small):
    from voucherlab.operators.segmentation import voucher_winners as winners
    from voucherlab.plans import queries as q

    found = winners(q.segment_history(spark, sf_small))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1


def test_counts_aggregate_partially_before_the_shuffle(spark, sf_small):
    from voucherlab.operators.segmentation import count_long
    from voucherlab.plans import queries as q

    plan = count_long(q._long(spark, sf_small))._jdf.queryExecution().executedPlan().toString()
    lines = [line.strip() for line in plan.splitlines()]
    aggregate_lines = [i for i, line in enumerate(lines) if "HashAggregate" in line]
    exchange_lines = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(aggregate_lines) == 2 and len(exchange_lines) == 1
    assert aggregate_lines[0] < exchange_lines[0] < aggregate_lines[1]
    assert "partial_count" in lines[aggregate_lines[1]]


def test_scoring_broadcasts_the_lookup(spark, sf_small):
    from voucherlab.plans import queries as q

    plan = q.score_requests(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_many_rare_amounts_change_no_winner(spark):
    rows = [("A", 0, float(k)) for k in range(2000)] + [("A", 0, 5.0), ("A", 0, None), ("A", 0, None), (None, 5, 1.0)]
    frame = spark.createDataFrame(rows, "country_code string, frequent_segment int, voucher_amount double")
    winners = {tuple(r) for r in top_voucher_by_band(frame, "frequent_segment").collect()}
    assert winners == {("A", 0, 5.0), ("A", 0, None), (None, 5, 1.0)}
