"""Sales, menu and guest-satisfaction reports over the stored tables.

Every report is a declarative DataFrame plan: filters and column pruning reach
the Parquet scan, aggregations run as partial plus final aggregates (so a hot
location is combined map-side before the shuffle), and joins are equi-joins on
``order_id`` whose child side is aggregated per order before it is joined.
Sums of money stay exact decimals; averages are ``double(sum) / count``.
Reference SQL constants beside each report state the same result for DuckDB.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.time import daypart, utc_date, utc_hour, utc_trunc
from tillflow.schemas import MONEY_SUM


def _avg(sum_col, count_col):
    """``double(sum) / count``; NULL when the count is 0."""
    return F.try_divide(sum_col.cast("double"), count_col.cast("double"))


def paid_orders(orders: DataFrame) -> DataFrame:
    """Orders whose ``total`` is set; the base of the sales and menu reports."""
    return orders.where(F.col("total").isNotNull())


PAID_ORDERS_SQL = "SELECT * FROM dining_orders WHERE total IS NOT NULL"


def paid_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines of paid orders (a semi join, so each line appears once)."""
    paid_ids = paid_orders(orders).select("order_id")
    return items.join(paid_ids, "order_id", "left_semi").select(*items.columns)


PAID_ORDER_ITEMS_SQL = """
SELECT i.* FROM order_items i
WHERE i.order_id IN (SELECT order_id FROM dining_orders WHERE total IS NOT NULL)
"""


def hourly_sales(orders: DataFrame) -> DataFrame:
    """Paid orders by UTC hour, location and service type, newest hour first."""
    return (
        paid_orders(orders)
        .groupBy(utc_trunc("hour", "order_ts").alias("hour"), "location_code", "service_type")
        .agg(F.count("*").alias("order_count"),
             F.sum("subtotal").cast(MONEY_SUM).alias("subtotal"),
             F.sum("tax").cast(MONEY_SUM).alias("tax"),
             F.sum("tip").cast(MONEY_SUM).alias("tip"),
             F.sum("total").cast(MONEY_SUM).alias("total"))
        .withColumn("avg_order_value", _avg(F.col("total"), F.col("order_count")))
        .orderBy(F.desc("hour"), "location_code", "service_type")
    )


HOURLY_SALES_SQL = """
SELECT date_trunc('hour', order_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
       location_code, service_type,
       count(*) AS order_count,
       sum(subtotal) AS subtotal, sum(tax) AS tax, sum(tip) AS tip, sum(total) AS total,
       CAST(sum(total) AS DOUBLE) / count(*) AS avg_order_value
FROM dining_orders WHERE total IS NOT NULL
GROUP BY 1, 2, 3
"""


def daily_sales(orders: DataFrame) -> DataFrame:
    """Paid orders by UTC day and location: count, revenue (tax and tip included), tips."""
    return (
        paid_orders(orders)
        .groupBy(utc_trunc("day", "order_ts").alias("day"), "location_code")
        .agg(F.count("*").alias("order_count"),
             F.sum("total").cast(MONEY_SUM).alias("total_revenue"),
             F.sum("tip").cast(MONEY_SUM).alias("total_tips"),
             F.count("tip").alias("_tips"))
        .select("day", "location_code", "order_count", "total_revenue",
                _avg(F.col("total_revenue"), F.col("order_count")).alias("avg_order_value"),
                "total_tips",
                _avg(F.col("total_tips"), F.col("_tips")).alias("avg_tip"))
        .orderBy(F.desc("day"), "location_code")
    )


DAILY_SALES_SQL = """
SELECT date_trunc('day', order_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS day,
       location_code,
       count(*) AS order_count,
       sum(total) AS total_revenue,
       CAST(sum(total) AS DOUBLE) / count(*) AS avg_order_value,
       sum(tip) AS total_tips,
       CAST(sum(tip) AS DOUBLE) / nullif(count(tip), 0) AS avg_tip
FROM dining_orders WHERE total IS NOT NULL
GROUP BY 1, 2
"""


def menu_performance(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines of paid orders by (category, item_name), highest revenue first."""
    return (
        paid_order_items(items, orders)
        .groupBy("category", "item_name")
        .agg(F.count("*").alias("times_ordered"),
             F.sum("qty").cast("bigint").alias("total_quantity_sold"),
             F.sum("extended_price").cast(MONEY_SUM).alias("total_revenue"),
             F.sum("unit_price").alias("_unit_sum"),
             F.count("unit_price").alias("_unit_n"),
             F.count("extended_price").alias("_ext_n"))
        .select("category", "item_name", "times_ordered", "total_quantity_sold", "total_revenue",
                _avg(F.col("_unit_sum"), F.col("_unit_n")).alias("avg_unit_price"),
                _avg(F.col("total_revenue"), F.col("_ext_n")).alias("avg_extended_price"))
        .orderBy(F.desc("total_revenue"), "category", "item_name")
    )


MENU_PERFORMANCE_SQL = """
SELECT i.category, i.item_name,
       count(*) AS times_ordered,
       CAST(sum(i.qty) AS BIGINT) AS total_quantity_sold,
       sum(i.extended_price) AS total_revenue,
       CAST(sum(i.unit_price) AS DOUBLE) / count(i.unit_price) AS avg_unit_price,
       CAST(sum(i.extended_price) AS DOUBLE) / count(i.extended_price) AS avg_extended_price
FROM order_items i JOIN dining_orders o ON i.order_id = o.order_id
WHERE o.total IS NOT NULL
GROUP BY 1, 2
"""


# Baskets with more different items than this are split over tasks before their pairs are counted.
WIDE_BASKET = 200


def menu_pairs(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Pairs of menu items found in one paid order, with the lift of each pair.

    An item is a (category, item_name).  Equal baskets are counted before their pairs are
    written out, so the work follows the number of different baskets, not that of orders.
    """
    baskets = (paid_order_items(items, orders).groupBy("order_id")
               .agg(F.sort_array(F.collect_set(F.struct("category", "item_name"))).alias("items"))
               .groupBy("items").agg(F.count("*").alias("orders")))
    single = baskets.select("orders", F.explode("items").alias("item")).groupBy("item").agg(F.sum("orders").alias("orders"))

    def firsts(rows: DataFrame) -> DataFrame:
        return rows.select("orders", "items", F.posexplode("items").alias("at", "a"))
    wide = F.size("items") > WIDE_BASKET
    apart = firsts(baskets.where(wide)).repartition("items", "at").unionByName(firsts(baskets.where(~wide)))
    others = F.slice("items", F.col("at") + 2, F.size("items"))
    pairs = apart.select("orders", "a", F.explode(others).alias("b")).groupBy("a", "b").agg(F.sum("orders").alias("orders"))
    total = baskets.agg(F.sum("orders").cast("double").alias("total"))
    return (pairs.join(single.select(F.col("item").alias("a"), F.col("orders").alias("orders_a")), "a")
            .join(single.select(F.col("item").alias("b"), F.col("orders").alias("orders_b")), "b")
            .crossJoin(total)
            .select(F.col("a.category").alias("category_a"), F.col("a.item_name").alias("item_a"),
                    F.col("b.category").alias("category_b"), F.col("b.item_name").alias("item_b"),
                    "orders", "orders_a", "orders_b",
                    (F.col("orders") * F.col("total") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
            .orderBy(F.desc("lift"), "category_a", "item_a", "category_b", "item_b"))


MENU_PAIRS_SQL = """
WITH x AS (SELECT DISTINCT i.order_id, i.category, i.item_name FROM order_items i
           WHERE i.order_id IN (SELECT order_id FROM dining_orders WHERE total IS NOT NULL)),
n AS (SELECT category, item_name, count(*) AS orders FROM x GROUP BY 1, 2),
p AS (SELECT a.category AS category_a, a.item_name AS item_a, b.category AS category_b, b.item_name AS item_b,
             count(*) AS orders
      FROM x a JOIN x b ON a.order_id = b.order_id AND (a.category, a.item_name) < (b.category, b.item_name)
      GROUP BY 1, 2, 3, 4)
SELECT p.*, na.orders AS orders_a, nb.orders AS orders_b,
       CAST(p.orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM x)
         / (CAST(na.orders AS DOUBLE) * nb.orders) AS lift
FROM p JOIN n na ON (na.category, na.item_name) = (p.category_a, p.item_a)
       JOIN n nb ON (nb.category, nb.item_name) = (p.category_b, p.item_b)
"""


def satisfaction_summary(feedback: DataFrame) -> DataFrame:
    """Daily satisfaction from feedback having both scores, newest day first."""
    rated = feedback.where(F.col("rating").isNotNull() & F.col("nps").isNotNull())
    n = F.count("*")
    return (
        rated.groupBy(utc_trunc("day", "created_ts").alias("day"))
        .agg(n.alias("feedback_count"),
             F.avg("rating").alias("avg_rating"),
             F.avg("nps").alias("avg_nps"),
             (F.count_if(F.col("rating") >= 4).cast("double") * 100 / n).alias("satisfaction_rate"),
             (F.count_if(F.col("nps") >= 9).cast("double") * 100 / n).alias("promoter_rate"),
             (F.count_if(F.col("nps") <= 6).cast("double") * 100 / n).alias("detractor_rate"))
        .orderBy(F.desc("day"))
    )


SATISFACTION_SUMMARY_SQL = """
SELECT date_trunc('day', created_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS day,
       count(*) AS feedback_count,
       avg(rating) AS avg_rating, avg(nps) AS avg_nps,
       CAST(count(*) FILTER (WHERE rating >= 4) AS DOUBLE) * 100 / count(*) AS satisfaction_rate,
       CAST(count(*) FILTER (WHERE nps >= 9) AS DOUBLE) * 100 / count(*) AS promoter_rate,
       CAST(count(*) FILTER (WHERE nps <= 6) AS DOUBLE) * 100 / count(*) AS detractor_rate
FROM feedback WHERE rating IS NOT NULL AND nps IS NOT NULL
GROUP BY 1
"""


def _lines_per_order(items: DataFrame) -> DataFrame:
    """Per order id: line count, units and the sum of extended prices."""
    return items.groupBy("order_id").agg(
        F.count("*").alias("_lines"),
        F.sum("qty").alias("_units"),
        F.sum("extended_price").alias("_ext"))


def order_metrics(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per stored order: lines, units and the subtotal implied by its lines.

    Lines are aggregated per order before the join, so the shuffle moves one
    row per order instead of one per line.
    """
    per_order = _lines_per_order(items)
    return (
        orders.select("order_id").join(per_order, "order_id", "left")
        .select("order_id",
                F.coalesce(F.col("_lines"), F.lit(0)).cast("int").alias("item_count"),
                F.col("_units").cast("int").alias("total_items"),
                F.col("_ext").cast(MONEY_SUM).alias("calculated_subtotal"))
    )


ORDER_METRICS_SQL = """
SELECT o.order_id,
       CAST(count(i.order_item_id) AS INTEGER) AS item_count,
       CAST(sum(i.qty) AS INTEGER) AS total_items,
       sum(i.extended_price) AS calculated_subtotal
FROM dining_orders o LEFT JOIN order_items i ON i.order_id = o.order_id
GROUP BY o.order_id
"""


def daypart_sales(orders: DataFrame) -> DataFrame:
    """Paid orders by daypart of the UTC order hour and by location."""
    return (
        paid_orders(orders)
        .groupBy(daypart("order_ts").alias("daypart"), "location_code")
        .agg(F.count("*").alias("order_count"),
             F.sum("total").cast(MONEY_SUM).alias("revenue"))
        .withColumn("avg_order_value", _avg(F.col("revenue"), F.col("order_count")))
        .orderBy("daypart", "location_code")
    )


DAYPART_SALES_SQL = """
SELECT CASE WHEN hour(order_ts AT TIME ZONE 'UTC') BETWEEN 6 AND 10 THEN 'morning'
            WHEN hour(order_ts AT TIME ZONE 'UTC') BETWEEN 11 AND 14 THEN 'midday'
            WHEN hour(order_ts AT TIME ZONE 'UTC') BETWEEN 17 AND 22 THEN 'evening'
            ELSE 'other' END AS daypart,
       location_code, count(*) AS order_count, sum(total) AS revenue,
       CAST(sum(total) AS DOUBLE) / count(*) AS avg_order_value
FROM dining_orders WHERE total IS NOT NULL
GROUP BY 1, 2
"""


def location_daily_scorecard(orders: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per location and UTC order day: orders, paid orders, revenue, feedback and rating.

    Feedback counts for the day and location of the order it names; it is
    first reduced to one row per order, then joined.
    """
    fb = (feedback.where(F.col("order_id").isNotNull())
          .groupBy("order_id")
          .agg(F.count("*").alias("_fb"), F.sum("rating").alias("_rsum"),
               F.count("rating").alias("_rn")))
    return (
        orders.select("order_id", "location_code", "order_ts", "total")
        .join(fb, "order_id", "left")
        .groupBy("location_code", utc_trunc("day", "order_ts").alias("day"))
        .agg(F.count("*").alias("orders"),
             F.count("total").alias("paid_orders"),
             F.sum("total").cast(MONEY_SUM).alias("revenue"),
             F.coalesce(F.sum("_fb"), F.lit(0)).cast("bigint").alias("feedback_count"),
             F.sum("_rsum").alias("_rsum"), F.sum("_rn").alias("_rn"))
        .select("location_code", "day", "orders", "paid_orders", "revenue", "feedback_count",
                F.when(F.col("_rn") > 0, _avg(F.col("_rsum"), F.col("_rn"))).alias("avg_rating"))
        .orderBy("location_code", "day")
    )


LOCATION_DAILY_SCORECARD_SQL = """
WITH fb AS (
  SELECT order_id, count(*) AS n, sum(rating) AS rsum, count(rating) AS rn
  FROM feedback WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.location_code,
       date_trunc('day', o.order_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS day,
       count(*) AS orders, count(o.total) AS paid_orders, sum(o.total) AS revenue,
       CAST(coalesce(sum(fb.n), 0) AS BIGINT) AS feedback_count,
       CAST(sum(fb.rsum) AS DOUBLE) / nullif(sum(fb.rn), 0) AS avg_rating
FROM dining_orders o LEFT JOIN fb ON fb.order_id = o.order_id
GROUP BY 1, 2
"""


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Daily payments by method and provider with each group's share of the day's amount."""
    groups = (
        payments.where(F.col("processed_at").isNotNull())
        .groupBy(utc_trunc("day", "processed_at").alias("day"), "method", "provider")
        .agg(F.count("*").alias("payments"), F.sum("amount").cast(MONEY_SUM).alias("amount"))
    )
    day_total = F.sum("amount").over(Window.partitionBy("day"))
    return (groups.withColumn("share_of_day", F.try_divide(F.col("amount").cast("double"),
                                                           day_total.cast("double")))
            .orderBy(F.desc("day"), "method", "provider"))


PAYMENT_METHOD_MIX_SQL = """
WITH g AS (
  SELECT date_trunc('day', processed_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS day,
         method, provider, count(*) AS payments, sum(amount) AS amount
  FROM payments WHERE processed_at IS NOT NULL GROUP BY 1, 2, 3)
SELECT day, method, provider, payments, amount,
       CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY day) AS DOUBLE) AS share_of_day
FROM g
"""


def tip_rate_by_service(orders: DataFrame) -> DataFrame:
    """Mean and weighted tip rate and zero-tip share by service type and location."""
    base = orders.where(F.col("tip").isNotNull() & F.col("subtotal").isNotNull()
                        & (F.col("subtotal") > 0))
    n = F.count("*")
    return (
        base.groupBy("service_type", "location_code")
        .agg(n.alias("orders"),
             F.avg(F.col("tip").cast("double") / F.col("subtotal").cast("double")).alias("avg_tip_rate"),
             (F.sum("tip").cast("double") / F.sum("subtotal").cast("double")).alias("weighted_tip_rate"),
             (F.count_if(F.col("tip") == 0).cast("double") / n).alias("zero_tip_share"))
        .orderBy("service_type", "location_code")
    )


TIP_RATE_BY_SERVICE_SQL = """
SELECT service_type, location_code, count(*) AS orders,
       avg(CAST(tip AS DOUBLE) / CAST(subtotal AS DOUBLE)) AS avg_tip_rate,
       CAST(sum(tip) AS DOUBLE) / CAST(sum(subtotal) AS DOUBLE) AS weighted_tip_rate,
       CAST(count(*) FILTER (WHERE tip = 0) AS DOUBLE) / count(*) AS zero_tip_share
FROM dining_orders
WHERE tip IS NOT NULL AND subtotal IS NOT NULL AND subtotal > 0
GROUP BY 1, 2
"""


def basket_size_distribution(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Paid orders counted by (number of lines, units) with their mean total."""
    per_order = _lines_per_order(items)
    return (
        paid_orders(orders).select("order_id", "total")
        .join(per_order, "order_id", "left")
        .groupBy(F.coalesce("_lines", F.lit(0)).cast("bigint").alias("lines"),
                 F.coalesce("_units", F.lit(0)).cast("bigint").alias("units"))
        .agg(F.count("*").alias("orders"), F.sum("total").alias("_tsum"))
        .select("lines", "units", "orders", _avg(F.col("_tsum"), F.col("orders")).alias("avg_total"))
        .orderBy("lines", "units")
    )


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH per AS (SELECT order_id, count(*) AS n, sum(qty) AS u FROM order_items GROUP BY order_id)
SELECT CAST(coalesce(per.n, 0) AS BIGINT) AS lines, CAST(coalesce(per.u, 0) AS BIGINT) AS units,
       count(*) AS orders, CAST(sum(o.total) AS DOUBLE) / count(*) AS avg_total
FROM dining_orders o LEFT JOIN per ON per.order_id = o.order_id
WHERE o.total IS NOT NULL
GROUP BY 1, 2
"""


def top_items_per_location(items: DataFrame, orders: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` menu items of highest revenue at each location over paid orders.

    Lines are aggregated to one row per (location, item) first; the ranking
    window then runs over that small table and Spark applies the limit per
    location inside the window (``WindowGroupLimit``).
    """
    paid = paid_orders(orders).select("order_id", "location_code")
    per_item = (
        items.select("order_id", "category", "item_name", "extended_price", "qty")
        .join(paid, "order_id")
        .groupBy("location_code", "category", "item_name")
        .agg(F.sum("extended_price").cast(MONEY_SUM).alias("revenue"),
             F.sum("qty").cast("bigint").alias("units"))
    )
    w = Window.partitionBy("location_code").orderBy(F.desc("revenue"), "category", "item_name")
    return (per_item.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("location_code", "rank", "category", "item_name", "revenue", "units")
            .orderBy("location_code", "rank"))


TOP_ITEMS_PER_LOCATION_SQL = """
WITH per AS (
  SELECT o.location_code, i.category, i.item_name,
         sum(i.extended_price) AS revenue, CAST(sum(i.qty) AS BIGINT) AS units
  FROM order_items i JOIN dining_orders o ON i.order_id = o.order_id
  WHERE o.total IS NOT NULL GROUP BY 1, 2, 3),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY location_code
                 ORDER BY revenue DESC, category COLLATE "C", item_name COLLATE "C") AS INTEGER) AS rank
  FROM per)
SELECT location_code, rank, category, item_name, revenue, units FROM r WHERE rank <= 5
"""


def rolling_7day_revenue(orders: DataFrame) -> DataFrame:
    """Daily paid revenue per location with the trailing seven-calendar-day totals.

    The range frame runs over one row per (location, day), so days without
    orders count as zero and the window input stays small.
    """
    daily = (
        paid_orders(orders)
        .groupBy("location_code", utc_trunc("day", "order_ts").alias("day"))
        .agg(F.sum("total").alias("revenue"), F.count("*").alias("_n"))
    )
    day_num = F.floor(F.unix_micros("day") / F.lit(86400 * 1_000_000)).cast("bigint")
    w = Window.partitionBy("location_code").orderBy(day_num).rangeBetween(-6, 0)
    return (
        daily.select("location_code", "day",
                     F.col("revenue").cast(MONEY_SUM).alias("revenue"),
                     F.sum("revenue").over(w).cast(MONEY_SUM).alias("revenue_7d"),
                     F.sum("_n").over(w).cast("bigint").alias("orders_7d"))
        .orderBy("location_code", "day")
    )


ROLLING_7DAY_REVENUE_SQL = """
WITH d AS (
  SELECT location_code,
         date_trunc('day', order_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS day,
         sum(total) AS revenue, count(*) AS n
  FROM dining_orders WHERE total IS NOT NULL GROUP BY 1, 2)
SELECT location_code, day, revenue,
       sum(revenue) OVER w AS revenue_7d,
       CAST(sum(n) OVER w AS BIGINT) AS orders_7d
FROM d
WINDOW w AS (PARTITION BY location_code ORDER BY day
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def customer_feedback_history(feedback: DataFrame, orders: DataFrame) -> DataFrame:
    """Per guest: feedback count, mean scores, first and last feedback, locations visited.

    Scores come from one aggregate over feedback; distinct locations from a
    second one over feedback joined to orders.  Rows without an order never
    enter the join, so NULL order ids cannot pile onto one shuffle partition.
    """
    fb = feedback.where(F.col("customer_id").isNotNull()).withColumn(
        "customer_id", F.lower("customer_id"))
    scores = fb.groupBy("customer_id").agg(
        F.count("*").alias("feedback_count"),
        F.avg("rating").alias("avg_rating"),
        F.avg("nps").alias("avg_nps"),
        F.min("created_ts").alias("first_created"),
        F.max("created_ts").alias("last_created"))
    locs = (fb.where(F.col("order_id").isNotNull()).select("customer_id", "order_id")
            .join(orders.select("order_id", "location_code"), "order_id")
            .groupBy("customer_id")
            .agg(F.count_distinct("location_code").alias("locations")))
    return (scores.join(locs, "customer_id", "left")
            .withColumn("locations", F.coalesce("locations", F.lit(0)).cast("bigint"))
            .orderBy("customer_id"))


CUSTOMER_FEEDBACK_HISTORY_SQL = """
SELECT lower(f.customer_id) AS customer_id, count(*) AS feedback_count,
       avg(f.rating) AS avg_rating, avg(f.nps) AS avg_nps,
       min(f.created_ts) AS first_created, max(f.created_ts) AS last_created,
       count(DISTINCT o.location_code) AS locations
FROM feedback f LEFT JOIN dining_orders o ON o.order_id = f.order_id
WHERE f.customer_id IS NOT NULL
GROUP BY 1
"""


def order_lifecycle(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: stored times of the order, its last line and first payment."""
    li = items.groupBy("order_id").agg(F.count("*").alias("lines"),
                                       F.max("created_at").alias("last_line_at"))
    pay = payments.groupBy("order_id").agg(F.count("*").alias("payments"),
                                           F.min("processed_at").alias("first_paid_at"))
    return (
        orders.select("order_id", "order_ts", "created_at", "total")
        .join(li, "order_id", "left").join(pay, "order_id", "left")
        .select("order_id", "order_ts", "created_at",
                F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                "last_line_at",
                F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                "first_paid_at",
                ((F.unix_micros("first_paid_at") - F.unix_micros("order_ts")).cast("double")
                 / 60_000_000).alias("minutes_to_payment"),
                F.col("total").isNotNull().alias("paid"))
    )


ORDER_LIFECYCLE_SQL = """
WITH li AS (SELECT order_id, count(*) AS n, max(created_at) AS last_line_at
            FROM order_items GROUP BY order_id),
     pay AS (SELECT order_id, count(*) AS n, min(processed_at) AS first_paid_at
             FROM payments GROUP BY order_id)
SELECT o.order_id, o.order_ts, o.created_at,
       coalesce(li.n, 0) AS lines, li.last_line_at,
       coalesce(pay.n, 0) AS payments, pay.first_paid_at,
       CAST(epoch_us(pay.first_paid_at) - epoch_us(o.order_ts) AS DOUBLE) / 60000000 AS minutes_to_payment,
       o.total IS NOT NULL AS paid
FROM dining_orders o LEFT JOIN li ON li.order_id = o.order_id
LEFT JOIN pay ON pay.order_id = o.order_id
"""


AGE_BANDS = [("under_1h", dt.timedelta(hours=1)), ("1h_to_24h", dt.timedelta(hours=24)),
             ("1d_to_7d", dt.timedelta(days=7))]
OLDEST_BAND = "over_7d"


def unpaid_order_aging(orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Orders without a total at ``as_of`` by location and age band."""
    age = F.lit(as_of) - F.col("order_ts")
    band = None
    for name, limit in AGE_BANDS:
        cond = age < F.lit(limit)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    band = band.otherwise(F.lit(OLDEST_BAND))
    return (
        orders.where(F.col("total").isNull() & (F.col("order_ts") <= F.lit(as_of)))
        .groupBy("location_code", band.alias("age_band"))
        .agg(F.count("*").alias("orders"), F.min("order_ts").alias("oldest_order_ts"))
        .orderBy("location_code", "age_band")
    )


UNPAID_ORDER_AGING_SQL = """
SELECT location_code,
       CASE WHEN TIMESTAMPTZ '2026-03-15 00:00:00+00' - order_ts < INTERVAL 1 HOUR THEN 'under_1h'
            WHEN TIMESTAMPTZ '2026-03-15 00:00:00+00' - order_ts < INTERVAL 24 HOUR THEN '1h_to_24h'
            WHEN TIMESTAMPTZ '2026-03-15 00:00:00+00' - order_ts < INTERVAL 7 DAY THEN '1d_to_7d'
            ELSE 'over_7d' END AS age_band,
       count(*) AS orders, min(order_ts) AS oldest_order_ts
FROM dining_orders
WHERE total IS NULL AND order_ts <= TIMESTAMPTZ '2026-03-15 00:00:00+00'
GROUP BY 1, 2
"""


def satisfaction_by_service_type(feedback: DataFrame, orders: DataFrame) -> DataFrame:
    """Rating, NPS index and satisfaction per service type and location of the order."""
    rated = feedback.where(F.col("rating").isNotNull() & F.col("nps").isNotNull()
                           & F.col("order_id").isNotNull()).select("order_id", "rating", "nps")
    n = F.count("*")
    return (
        rated.join(orders.select("order_id", "service_type", "location_code"), "order_id")
        .groupBy("service_type", "location_code")
        .agg(n.alias("feedback_count"),
             F.avg("rating").alias("avg_rating"),
             ((F.count_if(F.col("nps") >= 9) - F.count_if(F.col("nps") <= 6)).cast("double")
              * 100 / n).alias("nps_index"),
             (F.count_if(F.col("rating") >= 4).cast("double") * 100 / n).alias("satisfaction_rate"))
        .orderBy("service_type", "location_code")
    )


SATISFACTION_BY_SERVICE_TYPE_SQL = """
SELECT o.service_type, o.location_code, count(*) AS feedback_count, avg(f.rating) AS avg_rating,
       CAST(count(*) FILTER (WHERE f.nps >= 9) - count(*) FILTER (WHERE f.nps <= 6) AS DOUBLE)
         * 100 / count(*) AS nps_index,
       CAST(count(*) FILTER (WHERE f.rating >= 4) AS DOUBLE) * 100 / count(*) AS satisfaction_rate
FROM feedback f JOIN dining_orders o ON o.order_id = f.order_id
WHERE f.rating IS NOT NULL AND f.nps IS NOT NULL
GROUP BY 1, 2
"""


def payment_reconciliation(orders: DataFrame, payments: DataFrame,
                           tolerance: str = "0.01") -> DataFrame:
    """Per order with payments: their sum against the order total, with a status."""
    per = payments.groupBy("order_id").agg(F.count("*").alias("payments"),
                                           F.sum("amount").cast(MONEY_SUM).alias("paid_amount"))
    diff = (F.col("total") - F.col("paid_amount")).cast("decimal(21,2)")
    tol = F.lit(tolerance).cast("decimal(10,2)")
    return (
        orders.select("order_id", "total").join(per, "order_id")
        .withColumn("difference", diff)
        .withColumn("status",
                    F.when(F.col("total").isNull(), "no_total")
                    .when(F.abs("difference") <= tol, "matched")
                    .when(F.col("difference") > tol, "underpaid")
                    .otherwise("overpaid"))
        .select("order_id", "total", "payments", "paid_amount", "difference", "status")
    )


PAYMENT_RECONCILIATION_SQL = """
WITH per AS (SELECT order_id, count(*) AS payments, sum(amount) AS paid_amount
             FROM payments GROUP BY order_id)
SELECT o.order_id, o.total, per.payments, per.paid_amount,
       o.total - per.paid_amount AS difference,
       CASE WHEN o.total IS NULL THEN 'no_total'
            WHEN abs(o.total - per.paid_amount) <= 0.01 THEN 'matched'
            WHEN o.total - per.paid_amount > 0.01 THEN 'underpaid'
            ELSE 'overpaid' END AS status
FROM dining_orders o JOIN per ON per.order_id = o.order_id
"""


def category_daypart_mix(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each category's share of the lines of paid orders per daypart."""
    paid = paid_orders(orders).select("order_id", daypart("order_ts").alias("daypart"))
    groups = (
        items.select("order_id", "category", "qty", "extended_price").join(paid, "order_id")
        .groupBy("daypart", "category")
        .agg(F.count("*").alias("lines"), F.sum("qty").cast("bigint").alias("units"),
             F.sum("extended_price").cast(MONEY_SUM).alias("revenue"))
    )
    share = F.col("lines").cast("double") / F.sum("lines").over(Window.partitionBy("daypart"))
    return groups.withColumn("line_share", share).orderBy("daypart", "category")


CATEGORY_DAYPART_MIX_SQL = """
WITH g AS (
  SELECT CASE WHEN hour(o.order_ts AT TIME ZONE 'UTC') BETWEEN 6 AND 10 THEN 'morning'
              WHEN hour(o.order_ts AT TIME ZONE 'UTC') BETWEEN 11 AND 14 THEN 'midday'
              WHEN hour(o.order_ts AT TIME ZONE 'UTC') BETWEEN 17 AND 22 THEN 'evening'
              ELSE 'other' END AS daypart,
         i.category, count(*) AS lines, CAST(sum(i.qty) AS BIGINT) AS units,
         sum(i.extended_price) AS revenue
  FROM order_items i JOIN dining_orders o ON o.order_id = i.order_id
  WHERE o.total IS NOT NULL GROUP BY 1, 2)
SELECT daypart, category, lines, units, revenue,
       CAST(lines AS DOUBLE) / sum(lines) OVER (PARTITION BY daypart) AS line_share
FROM g
"""


def visit_summary(orders: DataFrame) -> DataFrame:
    """Per visit id (lower-cased): orders, paid orders, spend, locations and time span."""
    return (
        orders.where(F.col("visit_id").isNotNull())
        .groupBy(F.lower("visit_id").alias("visit_id"))
        .agg(F.count("*").alias("orders"), F.count("total").alias("paid_orders"),
             F.sum("total").cast(MONEY_SUM).alias("spend"),
             F.count_distinct("location_code").alias("locations"),
             F.min("order_ts").alias("first_order_ts"), F.max("order_ts").alias("last_order_ts"))
        .orderBy("visit_id")
    )


VISIT_SUMMARY_SQL = """
SELECT lower(visit_id) AS visit_id, count(*) AS orders, count(total) AS paid_orders,
       sum(total) AS spend, count(DISTINCT location_code) AS locations,
       min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts
FROM dining_orders WHERE visit_id IS NOT NULL GROUP BY 1
"""


def order_financial_recompute(orders: DataFrame, items: DataFrame,
                              tax_rate: str = "0.13") -> DataFrame:
    """Subtotal and tax recomputed from an order's lines, against the stored money.

    The subtotal is the exact sum of ``unit_price * qty`` and the tax that sum
    times ``tax_rate`` rounded half up to cents, as the point of sale prices it.
    """
    per = items.groupBy("order_id").agg(
        F.sum(F.col("unit_price") * F.col("qty")).cast(MONEY_SUM).alias("calculated_subtotal"))
    rate = F.lit(tax_rate).cast("decimal(5,4)")
    return (
        orders.select("order_id", "subtotal", "tax").join(per, "order_id")
        .select("order_id", "calculated_subtotal",
                F.round(F.col("calculated_subtotal") * rate, 2).cast(MONEY_SUM).alias("calculated_tax"),
                F.col("subtotal").alias("stored_subtotal"), F.col("tax").alias("stored_tax"))
        .withColumn("subtotal_matches", F.col("stored_subtotal") == F.col("calculated_subtotal"))
        .withColumn("tax_matches", F.col("stored_tax") == F.col("calculated_tax"))
    )


ORDER_FINANCIAL_RECOMPUTE_SQL = """
WITH per AS (SELECT order_id, sum(unit_price * qty) AS s FROM order_items GROUP BY order_id)
SELECT o.order_id, per.s AS calculated_subtotal, round(per.s * 0.13, 2) AS calculated_tax,
       o.subtotal AS stored_subtotal, o.tax AS stored_tax,
       o.subtotal = per.s AS subtotal_matches, o.tax = round(per.s * 0.13, 2) AS tax_matches
FROM dining_orders o JOIN per ON per.order_id = o.order_id
"""


def distinct_estimate(rows: DataFrame, groups: list, value: str, log2_size: int = 14) -> DataFrame:
    """Per group: row count ``_rows`` and a distinct-count estimate ``_distinct``.

    One aggregate over HyperLogLog sketches of 2^``log2_size`` registers (an error
    of about 0.8 %).  A sketch lists its values while they are few, so small groups
    come out exact or nearly so.
    """
    return rows.groupBy(*groups).agg(
        F.count("*").alias("_rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, log2_size)), F.lit(0)).cast("double").alias("_distinct"))


def approx_distinct_customers(feedback: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimated distinct guests giving feedback per location and order day (within 5%)."""
    fb = (feedback.where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())
          .select("order_id", F.lower("customer_id").alias("customer_id")))
    rows = (fb.join(orders.select("order_id", "location_code", "order_ts"), "order_id")
            .select("location_code", utc_trunc("day", "order_ts").alias("day"), "customer_id"))
    return (distinct_estimate(rows, ["location_code", "day"], "customer_id")
            .select("location_code", "day", F.col("_rows").alias("exact_rows"),
                    F.col("_distinct").alias("approx_customers"))
            .orderBy("location_code", "day"))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of paid totals per location."""
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (
        paid_orders(orders).groupBy("location_code")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("location_code", "n",
                F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
                F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
                F.col("_q")[2].cast("decimal(10,2)").alias("p99"))
        .orderBy("location_code")
    )


def approx_distinct_visits(orders: DataFrame) -> DataFrame:
    """Exact order count and estimated distinct visits per location and order day (within 5%)."""
    rows = orders.select("location_code", utc_trunc("day", "order_ts").alias("day"), "visit_id")
    return (distinct_estimate(rows, ["location_code", "day"], "visit_id")
            .select("location_code", "day", F.col("_rows").alias("orders"),
                    F.col("_distinct").alias("approx_visits"))
            .orderBy("location_code", "day"))


def item_price_check(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines whose stored extended price is not unit price times quantity.

    The point of sale prices a line as ``unit_price * qty``; a line stored
    with another value points at a pricing or transcription fault.  Lines
    carry the location of their order (NULL when the order is missing).
    """
    expected = (F.col("unit_price") * F.col("qty")).cast(MONEY_SUM)
    return (
        items.select("order_item_id", "order_id", "category", "unit_price", "qty", "extended_price")
        .where(F.col("extended_price") != expected)
        .join(orders.select("order_id", "location_code"), "order_id", "left")
        .select("order_item_id", "order_id", "location_code", "category", "unit_price", "qty",
                "extended_price", expected.alias("expected_price"),
                (F.col("extended_price") - expected).cast("decimal(21,2)").alias("difference"))
    )


ITEM_PRICE_CHECK_SQL = """
SELECT i.order_item_id, i.order_id, o.location_code, i.category, i.unit_price, i.qty,
       i.extended_price, i.unit_price * i.qty AS expected_price,
       i.extended_price - i.unit_price * i.qty AS difference
FROM order_items i LEFT JOIN dining_orders o ON o.order_id = i.order_id
WHERE i.extended_price <> i.unit_price * i.qty
"""


def feedback_latency(feedback: DataFrame, orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Hours from order to guest feedback per location and service type.

    ``late_share`` is the share of feedback created after ``as_of``, which a
    report computed at ``as_of`` cannot have seen yet.
    """
    hours = (F.unix_micros("created_ts") - F.unix_micros("order_ts")).cast("double") / 3_600_000_000
    n = F.count("*")
    return (
        feedback.where(F.col("order_id").isNotNull()).select("order_id", "created_ts")
        .join(orders.select("order_id", "location_code", "service_type", "order_ts"), "order_id")
        .groupBy("location_code", "service_type")
        .agg(n.alias("feedback_count"), F.avg(hours).alias("avg_hours"),
             F.max(hours).alias("max_hours"),
             (F.count_if(F.col("created_ts") > F.lit(as_of)).cast("double") / n).alias("late_share"))
        .orderBy("location_code", "service_type")
    )


FEEDBACK_LATENCY_SQL = """
SELECT o.location_code, o.service_type, count(*) AS feedback_count,
       avg(CAST(epoch_us(f.created_ts) - epoch_us(o.order_ts) AS DOUBLE) / 3600000000) AS avg_hours,
       max(CAST(epoch_us(f.created_ts) - epoch_us(o.order_ts) AS DOUBLE) / 3600000000) AS max_hours,
       CAST(count(*) FILTER (WHERE f.created_ts > TIMESTAMPTZ '2026-03-15 00:00:00+00') AS DOUBLE)
         / count(*) AS late_share
FROM feedback f JOIN dining_orders o ON o.order_id = f.order_id
GROUP BY 1, 2
"""


def location_weekday_hour_load(orders: DataFrame) -> DataFrame:
    """Paid orders per location, UTC weekday (1 for Monday to 7 for Sunday) and UTC hour, for staffing and capacity planning."""
    return (paid_orders(orders).groupBy("location_code", (F.weekday(utc_date("order_ts")) + 1).alias("weekday"),
                                        utc_hour("order_ts").alias("hour"))
            .agg(F.count("*").alias("paid_orders")))


LOCATION_WEEKDAY_HOUR_LOAD_SQL = """
SELECT location_code, CAST(isodow(order_ts AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
       CAST(hour(order_ts AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS paid_orders
FROM dining_orders WHERE total IS NOT NULL GROUP BY ALL
"""
