"""Reporting queries over the order / line-item star schema.

Each function takes ``(spark, base)``, where ``base`` is the folder holding
the tables, and returns a lazy DataFrame.  Filters are written as sargable
column predicates so they reach the Parquet scan, and only the columns a
query needs are selected before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.functions.time import year_range
from sparkfold.operators.ranks import exact_quantiles
from sparkfold.sources.tables import read_table

ORDER_COLS = ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate",
              "o_orderpriority"]


def revenue_by_region(spark: SparkSession, base: str) -> DataFrame:
    """1997 line count and discounted revenue per customer region.

    Revenue is summed exactly in decimal (price as decimal(12,2), discount as
    decimal(4,2)) and returned as double.  The two dimension tables nation and
    region are tiny and fixed, so they broadcast; orders is filtered to one
    year at the scan before it meets lineitem.
    """
    li = read_table(spark, base, "lineitem").select("l_orderkey", "l_extendedprice", "l_discount")
    o = (read_table(spark, base, "orders").where(year_range("o_orderdate", 1997))
         .select("o_orderkey", "o_custkey"))
    c = read_table(spark, base, "customer").select("c_custkey", "c_nationkey")
    n = read_table(spark, base, "nation").select("n_nationkey", "n_regionkey")
    r = read_table(spark, base, "region").select("r_regionkey", "r_name")
    geo = n.join(r, n.n_regionkey == r.r_regionkey).select("n_nationkey", "r_name")
    cust = c.join(F.broadcast(geo), c.c_nationkey == geo.n_nationkey).select("c_custkey", "r_name")
    lines = (li.join(o, li.l_orderkey == o.o_orderkey)
             .join(cust, o.o_custkey == cust.c_custkey))
    amount = (F.col("l_extendedprice").try_cast("decimal(12,2)")
              * (F.lit(1).cast("decimal(4,2)") - F.col("l_discount").try_cast("decimal(4,2)")))
    return lines.groupBy("r_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(amount).cast("double").alias("revenue"),
    )


def returnflag_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per return flag: line count, quantity sum, mean price, discount range, distinct orders."""
    li = read_table(spark, base, "lineitem")
    return li.groupBy("l_returnflag").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("l_quantity").alias("sum_qty"),
        F.avg("l_extendedprice").alias("avg_price"),
        F.min("l_discount").alias("min_discount"),
        F.max("l_discount").alias("max_discount"),
        F.count_distinct("l_orderkey").alias("n_orders"),
    )


def _order_totals(grouped) -> DataFrame:
    return grouped.agg(
        F.grouping_id().cast("int").alias("level"),
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("o_totalprice").alias("total_price"),
    ).select("o_orderstatus", "o_orderpriority", "level", "n_orders", "total_price")


def order_totals_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Order counts and totals by (status, priority), status subtotals and a grand total.

    ``level`` is the grouping bit mask (status 2, priority 1), which tells a
    rolled-up null apart from a null in the data.  The grand total is there
    even without orders, which a rollup alone doesn't give.
    """
    o = read_table(spark, base, "orders")
    none = F.lit(None).cast("string")
    total = o.agg(none.alias("o_orderstatus"), none.alias("o_orderpriority"), F.lit(3).alias("level"),
                  F.count(F.lit(1)).alias("n_orders"), F.sum("o_totalprice").alias("total_price"))
    return _order_totals(o.rollup("o_orderstatus", "o_orderpriority")).where("level < 3").unionByName(total)


def order_totals_cube(spark: SparkSession, base: str) -> DataFrame:
    """Order counts and totals for every subtotal combination of status and priority."""
    o = read_table(spark, base, "orders")
    return _order_totals(o.cube("o_orderstatus", "o_orderpriority"))


def price_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Standard deviation, population variance, correlation and covariance per return flag."""
    li = read_table(spark, base, "lineitem")
    both = F.col("l_quantity").isNotNull() & F.col("l_extendedprice").isNotNull()
    corr = F.corr("l_quantity", "l_extendedprice")
    return li.groupBy("l_returnflag").agg(
        F.count_if(both).alias("n_pairs"),
        F.stddev_samp("l_extendedprice").alias("stddev_price"),
        F.var_pop("l_extendedprice").alias("var_pop_price"),
        # 0/0 when either side has no spread: report null rather than NaN.
        F.nanvl(corr, F.lit(None).cast("double")).alias("corr_qty_price"),
        F.covar_samp("l_quantity", "l_extendedprice").alias("covar_samp_qty_price"),
    )


def price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact, linearly interpolated median, p90 and p99 of line prices per return flag."""
    li = read_table(spark, base, "lineitem").select("l_returnflag", "l_extendedprice")
    flags = li.groupBy(F.col("l_returnflag").alias("flag")).agg(F.count("l_extendedprice").alias("n_values"))
    found = exact_quantiles(li, ["l_returnflag"], "l_extendedprice", [0.5, 0.9, 0.99])
    return flags.join(found, flags["flag"].eqNullSafe(found["l_returnflag"]), "left").select(
        F.col("flag").alias("l_returnflag"), "n_values", *(F.col("quantiles")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))))


def filter_project(spark: SparkSession, base: str) -> DataFrame:
    """1996 line items with mid discounts, small quantities and flag A or R, priced net and gross."""
    li = read_table(spark, base, "lineitem")
    kept = li.where(
        (F.col("l_shipdate") >= F.expr("TIMESTAMP_NTZ'1996-01-01 00:00:00'"))
        & (F.col("l_shipdate") < F.expr("TIMESTAMP_NTZ'1997-01-01 00:00:00'"))
        & F.col("l_discount").between(0.05, 0.07)
        & (F.col("l_quantity") < 24)
        & F.col("l_returnflag").isin("A", "R"))
    net = F.col("l_extendedprice") * (F.lit(1.0) - F.col("l_discount"))
    return kept.select(
        "l_orderkey", "l_linenumber", "l_returnflag",
        net.alias("net_price"),
        (net * (F.lit(1.0) + F.col("l_tax"))).alias("gross_price"),
        F.trunc(F.to_date("l_shipdate"), "month").alias("ship_month"),
    )


def orders_left_lines(spark: SparkSession, base: str) -> DataFrame:
    """Orders with their line items; orders without lines keep one row with null line columns."""
    o = read_table(spark, base, "orders").select("o_orderkey", "o_custkey", "o_orderdate")
    li = read_table(spark, base, "lineitem").select("l_orderkey", "l_linenumber", "l_partkey",
                                                    "l_extendedprice")
    return o.join(li, o.o_orderkey == li.l_orderkey, "left").select(
        "o_orderkey", "o_custkey", "o_orderdate", "l_linenumber", "l_partkey", "l_extendedprice")


def orders_lines_full(spark: SparkSession, base: str) -> DataFrame:
    """Full outer join of orders and line items, unmatched rows of both sides kept."""
    o = read_table(spark, base, "orders").select("o_orderkey", "o_custkey")
    li = read_table(spark, base, "lineitem").select("l_orderkey", "l_linenumber", "l_extendedprice")
    return o.join(li, o.o_orderkey == li.l_orderkey, "full").select(
        "o_orderkey", "o_custkey", "l_orderkey", "l_linenumber", "l_extendedprice")


def orders_with_lines(spark: SparkSession, base: str) -> DataFrame:
    """Orders having at least one line item, each once (semi join)."""
    o = read_table(spark, base, "orders")
    li = read_table(spark, base, "lineitem").select("l_orderkey")
    return o.join(li, o.o_orderkey == li.l_orderkey, "left_semi").select(*ORDER_COLS)


def orders_without_lines(spark: SparkSession, base: str) -> DataFrame:
    """Orders having no line item (anti join; a null line key removes nothing)."""
    o = read_table(spark, base, "orders")
    li = read_table(spark, base, "lineitem").select("l_orderkey")
    return o.join(li, o.o_orderkey == li.l_orderkey, "left_anti").select(*ORDER_COLS)


def shipping_delay_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Line counts and mean price per ship month and shipping-delay bucket."""
    li = (read_table(spark, base, "lineitem").where(F.col("l_shipdate").isNotNull())
          .select("l_orderkey", "l_shipdate", "l_extendedprice"))
    o = (read_table(spark, base, "orders").where(F.col("o_orderdate").isNotNull())
         .select("o_orderkey", "o_orderdate"))
    j = li.join(o, li.l_orderkey == o.o_orderkey)
    delay = F.datediff(F.to_date("l_shipdate"), F.to_date("o_orderdate"))
    bucket = (F.when(delay < 0, "before_order").when(delay <= 30, "d0_30")
              .when(delay <= 90, "d31_90").otherwise("over_90"))
    return (j.select(F.trunc(F.to_date("l_shipdate"), "month").alias("ship_month"),
                     bucket.alias("bucket"), "l_extendedprice")
            .groupBy("ship_month", "bucket")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.avg("l_extendedprice").alias("avg_price")))


def _price_band(col: str) -> Column:
    """Monotone band of a price (higher price, higher band; 64 bands per decade).

    NaN sorts above every number, infinity next to it, and null below, as in a descending order
    with nulls last; prices at or below zero share the band under the
    positive ones.
    """
    c = F.col(col)
    return (F.when(c.isNull(), F.lit(-(2 ** 31)))
            .when(F.isnan(c), F.lit(2 ** 30))
            .when(c == float("inf"), F.lit(2 ** 30 - 1))
            .when(c <= 0, F.lit(-(2 ** 30)))
            .otherwise(F.floor(F.log10(c) * 64).cast("int")))


def _ntile(rn: Column, n: Column, buckets: int) -> Column:
    """``ntile(buckets)`` from a row number and the partition size, as Spark numbers them."""
    size = F.floor(n / buckets)
    padded = n % buckets
    head = (size + 1) * padded
    return F.when(rn <= head, F.floor((rn - 1) / (size + 1)) + 1).otherwise(
        padded + F.floor((rn - 1 - head) / size) + 1).cast("int")


def orders_rank_per_customer(spark: SparkSession, base: str) -> DataFrame:
    """Row number, rank, dense rank and quartile of each order within its customer by price.

    Two-level, so a customer with a very large share of the orders is spread
    over many tasks: ranks are computed inside (customer, price band)
    partitions, bands being disjoint price ranges, and shifted by the rows
    and distinct prices of the higher bands, taken from a window over one
    row per customer and band.
    """
    o = (read_table(spark, base, "orders").select("o_orderkey", "o_custkey", "o_totalprice")
         .withColumn("_band", _price_band("o_totalprice")))
    price = F.col("o_totalprice").desc_nulls_last()
    w = Window.partitionBy("o_custkey", "_band").orderBy(price, F.col("o_orderkey").asc())
    wr = Window.partitionBy("o_custkey", "_band").orderBy(price)
    local = o.select("o_orderkey", "o_custkey", "o_totalprice", "_band",
                     F.row_number().over(w).alias("_rn"), F.rank().over(wr).alias("_rk"),
                     F.dense_rank().over(wr).alias("_dr"))
    bands = local.groupBy("o_custkey", "_band").agg(F.count(F.lit(1)).alias("_n"),
                                                    F.max("_dr").alias("_d"))
    higher = Window.partitionBy("o_custkey").orderBy(F.col("_band").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy("o_custkey")
    offsets = bands.select(
        F.col("o_custkey").alias("_ck"), F.col("_band").alias("_bk"),
        F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_d").over(higher), F.lit(0)).alias("_off_d"),
        F.sum("_n").over(whole).alias("_total"))
    # Null customers form one group of their own, so the keys match null-safely.
    j = local.join(offsets, F.col("o_custkey").eqNullSafe(F.col("_ck"))
                   & (F.col("_band") == F.col("_bk")))
    rn = F.col("_off_n") + F.col("_rn")
    return j.select(
        "o_orderkey", "o_custkey", "o_totalprice",
        rn.cast("int").alias("rn"),
        (F.col("_off_n") + F.col("_rk")).cast("int").alias("rnk"),
        (F.col("_off_d") + F.col("_dr")).cast("int").alias("dense_rnk"),
        _ntile(rn, F.col("_total"), 4).alias("quartile"),
    )


def _day_block(col: str) -> Column:
    """Day number of a timestamp, null dates as the lowest block (they sort first)."""
    return F.coalesce(F.unix_date(F.to_date(col)), F.lit(-(2 ** 31)))


def orders_prev_next(spark: SparkSession, base: str) -> DataFrame:
    """Previous and next order of the same customer and days since the previous one.

    Two-level, so a customer with a very large share of the orders is still
    spread over many tasks: lag and lead run inside (customer, order day)
    partitions; each day's first and last order are then linked to the
    neighbouring days by a window over one row per customer and day, and
    fill in where the order is the first or last of its day.
    """
    o = (read_table(spark, base, "orders")
         .where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
         .select("o_orderkey", "o_custkey", "o_orderdate")
         .withColumn("_blk", _day_block("o_orderdate")))
    w = Window.partitionBy("o_custkey", "_blk").orderBy("o_orderdate", "o_orderkey")
    local = o.select(
        "o_orderkey", "o_custkey", "o_orderdate", "_blk",
        F.lag(F.struct("o_orderkey", "o_orderdate")).over(w).alias("_prev"),
        F.lead("o_orderkey").over(w).alias("_next"))
    order_pos = F.struct("o_orderdate", "o_orderkey")
    ends = o.groupBy("o_custkey", "_blk").agg(
        F.min_by("o_orderkey", order_pos).alias("_first"),
        F.max_by(F.struct("o_orderkey", "o_orderdate"), order_pos).alias("_last"))
    wb = Window.partitionBy("o_custkey").orderBy("_blk")
    links = ends.select("o_custkey", "_blk", F.lag("_last").over(wb).alias("_prev_day"),
                        F.lead("_first").over(wb).alias("_next_day"))
    j = local.join(links, ["o_custkey", "_blk"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_day"))
    return j.select(
        "o_orderkey", "o_custkey", "o_orderdate",
        prev["o_orderkey"].alias("prev_orderkey"),
        prev["o_orderdate"].alias("prev_orderdate"),
        F.coalesce(F.col("_next"), F.col("_next_day")).alias("next_orderkey"),
        F.datediff(F.to_date("o_orderdate"), F.to_date(prev["o_orderdate"])).alias(
            "days_since_prev"),
    )


def customer_running_total(spark: SparkSession, base: str) -> DataFrame:
    """Running total of each customer's order value in order-date order, row by row.

    Two-level prefix sum, so a customer with a very large share of the
    orders is spread over many tasks: running sums and row numbers inside
    (customer, order day) partitions, plus per-day offsets (orders and value
    of all earlier days) from a window over one row per customer and day.
    Null prices are skipped as in a plain running sum; the total is null
    until the first non-null price.
    """
    o = (read_table(spark, base, "orders").where(F.col("o_custkey").isNotNull())
         .select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
         .withColumn("_blk", _day_block("o_orderdate")))
    w = Window.partitionBy("o_custkey", "_blk").orderBy(F.col("o_orderdate").asc_nulls_first(),
                                                        F.col("o_orderkey").asc())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = o.select("o_orderkey", "o_custkey", "_blk",
                     F.row_number().over(w).alias("_rn"),
                     F.sum("o_totalprice").over(running).alias("_sum"))
    days = o.groupBy("o_custkey", "_blk").agg(F.count(F.lit(1)).alias("_n"),
                                              F.sum("o_totalprice").alias("_s"))
    before = Window.partitionBy("o_custkey").orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = days.select("o_custkey", "_blk",
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
                          F.sum("_s").over(before).alias("_off_s"))
    j = local.join(offsets, ["o_custkey", "_blk"])
    total = (F.when(F.col("_off_s").isNull(), F.col("_sum"))
             .when(F.col("_sum").isNull(), F.col("_off_s"))
             .otherwise(F.col("_off_s") + F.col("_sum")))
    return j.select("o_orderkey", "o_custkey",
                    (F.col("_off_n") + F.col("_rn")).cast("int").alias("order_seq"),
                    total.alias("running_total"))


def top_orders(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` orders with the highest total price (ties to the smaller key).

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own top ``k`` and only those reach the final merge.
    """
    o = (read_table(spark, base, "orders").where(F.col("o_totalprice").isNotNull())
         .select("o_orderkey", "o_custkey", "o_totalprice"))
    top = o.orderBy(F.col("o_totalprice").desc(), F.col("o_orderkey").asc()).limit(k)
    w = Window.orderBy(F.col("o_totalprice").desc(), F.col("o_orderkey").asc())
    return top.select(F.row_number().over(w).alias("rank"), "o_orderkey", "o_custkey",
                      "o_totalprice")


def top_orders_per_customer(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Each customer's ``k`` highest-priced orders (ties to the smaller key).

    The rank filter directly over a row_number window is planned with a
    per-partition group limit ahead of the shuffle, so only ``k`` rows per
    customer and task are exchanged.
    """
    o = (read_table(spark, base, "orders")
         .where(F.col("o_custkey").isNotNull() & F.col("o_totalprice").isNotNull())
         .select("o_orderkey", "o_custkey", "o_totalprice"))
    w = Window.partitionBy("o_custkey").orderBy(F.col("o_totalprice").desc(),
                                                F.col("o_orderkey").asc())
    return (o.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("o_custkey", "rank", "o_orderkey", "o_totalprice"))


def _year_customers(spark: SparkSession, base: str, year: int) -> DataFrame:
    o = read_table(spark, base, "orders")
    return o.where(F.col("o_custkey").isNotNull() & year_range("o_orderdate", year)).select(
        "o_custkey")


def customers_either_year(spark: SparkSession, base: str) -> DataFrame:
    """Customers who ordered in 1997 or 1998 (set union)."""
    return _year_customers(spark, base, 1997).union(_year_customers(spark, base, 1998)).distinct()


def customers_both_years(spark: SparkSession, base: str) -> DataFrame:
    """Customers who ordered in both 1997 and 1998 (set intersection)."""
    return _year_customers(spark, base, 1997).intersect(_year_customers(spark, base, 1998))


def customers_first_year_only(spark: SparkSession, base: str) -> DataFrame:
    """Customers who ordered in 1997 but not 1998 (set difference)."""
    return _year_customers(spark, base, 1997).subtract(_year_customers(spark, base, 1998))


def order_years_except_all(spark: SparkSession, base: str) -> DataFrame:
    """Customer keys once per 1997 order minus once per 1998 order (multiset difference)."""
    return _year_customers(spark, base, 1997).exceptAll(_year_customers(spark, base, 1998))


def order_years_intersect_all(spark: SparkSession, base: str) -> DataFrame:
    """Customer keys repeated min(1997 orders, 1998 orders) times (multiset intersection)."""
    return _year_customers(spark, base, 1997).intersectAll(_year_customers(spark, base, 1998))


# DuckDB statements of the same results, used by the tests as an independent check.

REVENUE_BY_REGION_SQL = """
SELECT r_name, count(*) AS n_lines,
       CAST(sum(CAST(l_extendedprice AS DECIMAL(12,2)) * (1 - CAST(l_discount AS DECIMAL(4,2))))
            AS DOUBLE) AS revenue
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
WHERE o_orderdate >= TIMESTAMP '1997-01-01' AND o_orderdate < TIMESTAMP '1998-01-01'
GROUP BY r_name
"""

RETURNFLAG_SUMMARY_SQL = """
SELECT l_returnflag, count(*) AS n_lines, sum(l_quantity) AS sum_qty,
       avg(l_extendedprice) AS avg_price, min(l_discount) AS min_discount,
       max(l_discount) AS max_discount, count(DISTINCT l_orderkey) AS n_orders
FROM lineitem GROUP BY l_returnflag
"""

ORDER_TOTALS_ROLLUP_SQL = """
SELECT o_orderstatus, o_orderpriority,
       CAST(GROUPING(o_orderstatus, o_orderpriority) AS INTEGER) AS level,
       count(*) AS n_orders, sum(o_totalprice) AS total_price
FROM orders GROUP BY ROLLUP (o_orderstatus, o_orderpriority)
"""

ORDER_TOTALS_CUBE_SQL = """
SELECT o_orderstatus, o_orderpriority,
       CAST(GROUPING(o_orderstatus, o_orderpriority) AS INTEGER) AS level,
       count(*) AS n_orders, sum(o_totalprice) AS total_price
FROM orders GROUP BY CUBE (o_orderstatus, o_orderpriority)
"""

PRICE_STATISTICS_SQL = """
SELECT l_returnflag,
       count(*) FILTER (WHERE l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL) AS n_pairs,
       stddev_samp(l_extendedprice) AS stddev_price, var_pop(l_extendedprice) AS var_pop_price,
       CASE WHEN isnan(corr(l_quantity, l_extendedprice)) THEN NULL
            ELSE corr(l_quantity, l_extendedprice) END AS corr_qty_price,
       covar_samp(l_quantity, l_extendedprice) AS covar_samp_qty_price
FROM lineitem GROUP BY l_returnflag
"""

PRICE_QUANTILES_SQL = """
SELECT l_returnflag, count(l_extendedprice) AS n_values,
       quantile_cont(l_extendedprice, 0.5) AS p50, quantile_cont(l_extendedprice, 0.9) AS p90,
       quantile_cont(l_extendedprice, 0.99) AS p99
FROM lineitem GROUP BY l_returnflag
"""

FILTER_PROJECT_SQL = """
SELECT l_orderkey, l_linenumber, l_returnflag,
       l_extendedprice * (1 - l_discount) AS net_price,
       l_extendedprice * (1 - l_discount) * (1 + l_tax) AS gross_price,
       CAST(date_trunc('month', l_shipdate) AS DATE) AS ship_month
FROM lineitem
WHERE l_shipdate >= TIMESTAMP '1996-01-01' AND l_shipdate < TIMESTAMP '1997-01-01'
  AND l_discount BETWEEN 0.05 AND 0.07 AND l_quantity < 24 AND l_returnflag IN ('A', 'R')
"""

ORDERS_LEFT_LINES_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate, l_linenumber, l_partkey, l_extendedprice
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey
"""

ORDERS_LINES_FULL_SQL = """
SELECT o_orderkey, o_custkey, l_orderkey, l_linenumber, l_extendedprice
FROM orders FULL OUTER JOIN lineitem ON l_orderkey = o_orderkey
"""

ORDERS_WITH_LINES_SQL = """
SELECT * FROM orders WHERE EXISTS (SELECT 1 FROM lineitem WHERE l_orderkey = o_orderkey)
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT * FROM orders WHERE NOT EXISTS (SELECT 1 FROM lineitem WHERE l_orderkey = o_orderkey)
"""

SHIPPING_DELAY_BUCKETS_SQL = """
WITH j AS (
  SELECT CAST(date_trunc('month', l_shipdate) AS DATE) AS ship_month,
         date_diff('day', CAST(o_orderdate AS DATE), CAST(l_shipdate AS DATE)) AS d,
         l_extendedprice
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey
  WHERE l_shipdate IS NOT NULL AND o_orderdate IS NOT NULL)
SELECT ship_month,
       CASE WHEN d < 0 THEN 'before_order' WHEN d <= 30 THEN 'd0_30'
            WHEN d <= 90 THEN 'd31_90' ELSE 'over_90' END AS bucket,
       count(*) AS n_lines, avg(l_extendedprice) AS avg_price
FROM j GROUP BY ALL
"""

ORDERS_RANK_PER_CUSTOMER_SQL = """
SELECT o_orderkey, o_custkey, o_totalprice,
  CAST(row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST, o_orderkey)
       AS INTEGER) AS rn,
  CAST(rank() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST) AS INTEGER) AS rnk,
  CAST(dense_rank() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST)
       AS INTEGER) AS dense_rnk,
  CAST(ntile(4) OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST, o_orderkey)
       AS INTEGER) AS quartile
FROM orders
"""

ORDERS_PREV_NEXT_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate,
  lag(o_orderkey) OVER w AS prev_orderkey, lag(o_orderdate) OVER w AS prev_orderdate,
  lead(o_orderkey) OVER w AS next_orderkey,
  CAST(date_diff('day', CAST(lag(o_orderdate) OVER w AS DATE), CAST(o_orderdate AS DATE))
       AS INTEGER) AS days_since_prev
FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
WINDOW w AS (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey)
"""

CUSTOMER_RUNNING_TOTAL_SQL = """
SELECT o_orderkey, o_custkey,
  CAST(row_number() OVER w AS INTEGER) AS order_seq,
  sum(o_totalprice) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM orders WHERE o_custkey IS NOT NULL
WINDOW w AS (PARTITION BY o_custkey ORDER BY o_orderdate ASC NULLS FIRST, o_orderkey)
"""

TOP_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY o_totalprice DESC, o_orderkey) AS INTEGER) AS rank,
       o_orderkey, o_custkey, o_totalprice
FROM orders WHERE o_totalprice IS NOT NULL
ORDER BY o_totalprice DESC, o_orderkey LIMIT 10
"""

TOP_ORDERS_PER_CUSTOMER_SQL = """
SELECT o_custkey, rank, o_orderkey, o_totalprice FROM (
  SELECT o_custkey, o_orderkey, o_totalprice,
    CAST(row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC, o_orderkey)
         AS INTEGER) AS rank
  FROM orders WHERE o_custkey IS NOT NULL AND o_totalprice IS NOT NULL) WHERE rank <= 3
"""

_Y97 = ("SELECT o_custkey FROM orders WHERE o_custkey IS NOT NULL AND "
        "o_orderdate >= TIMESTAMP '1997-01-01' AND o_orderdate < TIMESTAMP '1998-01-01'")
_Y98 = ("SELECT o_custkey FROM orders WHERE o_custkey IS NOT NULL AND "
        "o_orderdate >= TIMESTAMP '1998-01-01' AND o_orderdate < TIMESTAMP '1999-01-01'")
CUSTOMERS_EITHER_YEAR_SQL = f"{_Y97} UNION {_Y98}"
CUSTOMERS_BOTH_YEARS_SQL = f"{_Y97} INTERSECT {_Y98}"
CUSTOMERS_FIRST_YEAR_ONLY_SQL = f"{_Y97} EXCEPT {_Y98}"
ORDER_YEARS_EXCEPT_ALL_SQL = f"{_Y97} EXCEPT ALL {_Y98}"
ORDER_YEARS_INTERSECT_ALL_SQL = f"{_Y97} INTERSECT ALL {_Y98}"
