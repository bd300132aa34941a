"""Keep the stored daily sales report current by recomputing only what an ingest touched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.time import utc_trunc
from tillflow.operators.reports import daily_sales
from tillflow.plans.ingest import IngestStore, table_exists

KEY = ["day", "location_code"]
# Report columns whose change makes a day worth reporting, and their name in the list of changes.
FIGURES = {"order_count": "orders", "total_revenue": "revenue", "total_tips": "tips"}
_VERSIONS = "path string, batches long"


def touched_days(store: IngestStore, batches: int) -> DataFrame:
    """Day and location of every order that a batch after the first ``batches`` created or repriced."""
    later = F.col("batch_id") >= batches
    changed = (store.changes("order_inserts", of=later).select("order_id")
               .unionByName(store.changes("order_money", of=later).select("order_id")).distinct())
    return (store.order_attributes().join(changed, "order_id", "left_semi")
            .select(utc_trunc("day", "order_ts").alias("day"), "location_code").distinct())


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days and locations whose figures differ between two daily sales reports."""
    sides = [df.select(*KEY, F.lit(True).alias(side), *(F.col(c).alias(f"{n}_{side}") for c, n in FIGURES.items()))
             for df, side in ((before, "before"), (after, "after"))]
    same = F.col("before") & F.col("after")
    for name in FIGURES.values():
        same = same & F.col(f"{name}_before").eqNullSafe(F.col(f"{name}_after"))
    change = F.when(F.col("before").isNull(), "new").when(F.col("after").isNull(), "gone").otherwise("restated")
    return (sides[0].join(sides[1], KEY, "full").where(~F.coalesce(same, F.lit(False)))
            .select(*KEY, change.alias("change"), *(f"{n}_{side}" for n in FIGURES.values() for side in ("before", "after")))
            .orderBy(F.desc("day"), "location_code"))


def stored_daily_sales(store: IngestStore) -> tuple[DataFrame, int]:
    """The stored report and how many batches it covers; the first call writes it from the base tables."""
    versions = store.path("reports/daily_sales_versions")
    if not table_exists(store.spark, versions):
        _write(store, daily_sales(store.base("dining_orders")), 0)
    last = store.spark.read.schema(_VERSIONS).parquet(versions).orderBy(F.desc("batches")).first()
    return store.spark.read.parquet(last["path"]), last["batches"]


def _write(store: IngestStore, report: DataFrame, batches: int) -> DataFrame:
    path = store.path(f"reports/daily_sales/batches={batches}")
    report.write.mode("overwrite").parquet(path)
    store.spark.createDataFrame([(path, batches)], _VERSIONS).write.mode("overwrite").parquet(
        store.path(f"reports/daily_sales_versions/version={batches}"))
    return store.spark.read.parquet(path)


def refresh_daily_sales(store: IngestStore) -> DataFrame:
    """Bring the stored daily sales report up to the last committed batch; returns what changed.

    Only the days and locations of orders that the new batches created or repriced are
    computed again, from all their orders; the other rows are taken over.  Late payments and
    re-captures can so restate any past day.
    """
    before, covered = stored_daily_sales(store)
    batches = store.last_committed_batch() + 1
    if batches == covered:
        return report_changes(before.limit(0), before.limit(0))
    touched = touched_days(store, covered)
    orders = store.orders(batches).withColumn("day", utc_trunc("day", "order_ts"))
    again = daily_sales(orders.join(touched, KEY, "left_semi").drop("day"))
    after = _write(store, before.join(touched, KEY, "left_anti").unionByName(again), batches)
    return report_changes(before.join(touched, KEY, "left_semi"), after.join(touched, KEY, "left_semi"))
