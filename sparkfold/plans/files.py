"""File sources and sinks: format round trips and partitioned layouts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.session import scratch_path
from sparkfold.sources.tables import SCHEMAS, read_table
from sparkfold.sources.warehouse import write_date_partitioned

FORMATS = ["parquet", "orc", "csv", "json"]
_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Options that make text formats lossless: values are quoted, keep their white
# space and may span lines; timestamps are written to the microsecond.
CSV_OPTIONS = {
    "header": "true", "quoteAll": "true", "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": _TS, "encoding": "UTF-8",
}
#: Stands before every string in CSV, which can't tell an empty string from null.
CSV_MARK = "="
JSON_OPTIONS = {"timestampNTZFormat": _TS, "encoding": "UTF-8", "ignoreNullFields": "true"}


def write_format(df: DataFrame, fmt: str, path: str) -> None:
    """Write ``df`` to ``path`` in ``fmt`` with lossless options."""
    if fmt == "csv":
        df = df.select(*[F.concat(F.lit(CSV_MARK), c).alias(c) if kind == "string" else F.col(c)
                         for c, kind in df.dtypes])
    w = df.write.mode("overwrite").format(fmt)
    opts = CSV_OPTIONS if fmt == "csv" else JSON_OPTIONS if fmt == "json" else {}
    w.options(**opts).save(path)


def read_format(spark: SparkSession, fmt: str, path: str, schema: str) -> DataFrame:
    """Read ``path`` in ``fmt`` with a declared schema (never inferred)."""
    r = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        marked = r.options(**CSV_OPTIONS).load(path)
        return marked.select(*[F.expr(f"substring(`{c}`, {len(CSV_MARK) + 1})").alias(c) if kind == "string"
                               else F.col(c) for c, kind in marked.dtypes])
    if fmt == "json":
        r = r.options(timestampNTZFormat=_TS, multiLine="false")
    return r.load(path)


def file_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write orders as Parquet, ORC, CSV and JSON and return what each reads back."""
    orders = read_table(spark, base, "orders")
    root = scratch_path(spark, "roundtrip")
    parts = []
    for fmt in FORMATS:
        path = os.path.join(root, fmt)
        write_format(orders, fmt, path)
        back = read_format(spark, fmt, path, SCHEMAS["orders"])
        parts.append(back.select(F.lit(fmt).alias("format"), *back.columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partitioned_scan(spark: SparkSession, base: str, year: int = 1997) -> DataFrame:
    """Write orders partitioned by order year; read back one year by partition pruning."""
    orders = read_table(spark, base, "orders")
    path = scratch_path(spark, "orders_by_year")
    write_date_partitioned(orders.withColumn("o_year", F.year("o_orderdate")), path, "o_year", "o_orderkey")
    back = spark.read.schema(SCHEMAS["orders"] + ", o_year int").parquet(path)
    return back.where(F.col("o_year") == year)


# Reference SQL (DuckDB dialect) stating what each query above returns; the
# tests run it over the same tables and compare.

FILE_ROUNDTRIP_SQL = """
SELECT f.format, o.o_orderkey, o.o_custkey, o.o_orderstatus, o.o_totalprice, o.o_orderdate,
       o.o_orderpriority
FROM orders o CROSS JOIN (VALUES ('parquet'), ('orc'), ('csv'), ('json')) f(format)
"""

PARTITIONED_SCAN_SQL = """
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority,
       CAST(year(o_orderdate) AS INTEGER) AS o_year
FROM orders WHERE year(o_orderdate) = 1997
"""
