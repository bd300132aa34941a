"""Approximate reports stay within their stated tolerance of the exact answer."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from tillflow.functions.time import utc_trunc
from tillflow.operators import reports
from tillflow.sources.tables import read_table


def test_distinct_estimates_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    orders = read_table(spark, root, "dining_orders")
    feedback = read_table(spark, root, "feedback")
    exact_visits = {(r[0], r[1]): r[2] for r in orders.groupBy(
        "location_code", utc_trunc("day", "order_ts")).agg(F.count_distinct("visit_id")).collect()}
    for r in reports.approx_distinct_visits(orders).collect():
        exact = exact_visits[(r["location_code"], r["day"])]
        assert abs(r["approx_visits"] - exact) <= 0.05 * exact
    joined = (feedback.where(F.col("customer_id").isNotNull())
              .join(orders.select("order_id", "location_code", "order_ts"), "order_id"))
    exact_customers = {(r[0], r[1]): r[2] for r in joined.groupBy(
        "location_code", utc_trunc("day", "order_ts")).agg(
        F.count_distinct(F.lower("customer_id"))).collect()}
    got = reports.approx_distinct_customers(feedback, orders).collect()
    assert len(got) == len(exact_customers)
    for r in got:
        exact = exact_customers[(r["location_code"], r["day"])]
        assert abs(r["approx_customers"] - exact) <= 0.05 * exact


def test_quantile_ranks_within_one_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    orders = read_table(spark, root, "dining_orders")
    totals = {}
    for r in orders.where(F.col("total").isNotNull()).select("location_code", "total").collect():
        totals.setdefault(r[0], []).append(r[1])
    for r in reports.approx_order_value_quantiles(orders).collect():
        values = sorted(totals[r["location_code"]])
        n = len(values)
        assert r["n"] == n
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (r["location_code"], q)


def test_one_sketch_serves_large_and_tiny_groups(spark):
    # Made-up rows: one large group of 5,000 distinct values and one tiny group.
    rows = spark.range(20000).select(
        F.when(F.col("id") < 19990, F.lit("big")).otherwise(F.lit("tiny")).alias("g"),
        (F.col("id") % 5000).cast("string").alias("v"))
    got = {r["g"]: (r["_rows"], r["_distinct"]) for r in
           reports.distinct_estimate(rows, ["g"], "v").collect()}
    assert got["tiny"] == (10, 10.0)
    assert got["big"][0] == 19990
    assert abs(got["big"][1] - 5000) <= 0.05 * 5000
