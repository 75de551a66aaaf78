"""User-written Python functions inside queries, each checked against a built-in.

* a vectorised scalar function (``pandas_udf``) for the discounted price;
* a grouped function that pre-aggregates each Arrow batch in pandas
  (``mapInPandas``) before Spark's shuffle merges the partial results, so a
  heavy key never has to fit in one Python worker;
* a table function (``udtf``) that expands a JSON object into key/value rows.

The query reports, per function, how many rows it produced and how many
differ from the equivalent built-in expression.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sparkfold.sources.tables import read_table


@F.pandas_udf(DoubleType())
def discounted_price(price: pd.Series, discount: pd.Series) -> pd.Series:
    """price * (1 - discount), null when either is null."""
    return price * (1.0 - discount)


def _partial_user_totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        g = pdf.groupby("user_id", dropna=False).agg(
            n=("value", "size"), s=("value", "sum"), nn=("value", "count"))
        yield g.reset_index()


@F.udtf(returnType=StructType([StructField("key", StringType()),
                               StructField("value", StringType())]))
class JsonPairs:
    """One row per top-level member of a JSON object text (members as JSON text)."""

    def eval(self, text):
        if text is None:
            return
        try:
            obj = json.loads(text)
        except ValueError:
            return
        if not isinstance(obj, dict):
            return
        for k, v in obj.items():
            yield k, v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def python_functions(spark: SparkSession, base: str) -> DataFrame:
    """Rows and mismatches of each Python function against its built-in twin."""
    li = read_table(spark, base, "lineitem").select("l_extendedprice", "l_discount")
    builtin = F.col("l_extendedprice") * (F.lit(1.0) - F.col("l_discount"))
    udf = discounted_price("l_extendedprice", "l_discount")
    scalar = li.select(F.lit("scalar_discounted_price").alias("function"),
                       (~udf.eqNullSafe(builtin)).alias("bad"))

    ev = read_table(spark, base, "events").select("user_id", "value")
    partial = ev.mapInPandas(_partial_user_totals, "user_id long, n long, s double, nn long")
    by_py = partial.groupBy("user_id").agg(
        F.sum("n").alias("n"), F.when(F.sum("nn") > 0, F.sum("s")).alias("s"))
    by_jvm = ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("n2"), F.sum("value").alias("s2"))
    same_sum = F.coalesce(F.abs(F.col("s") - F.col("s2")) <= 1e-6 * F.greatest(
        F.lit(1.0), F.abs("s2")), F.col("s").isNull() & F.col("s2").isNull())
    grouped = by_py.join(by_jvm, by_py.user_id.eqNullSafe(by_jvm.user_id), "full").select(
        F.lit("grouped_user_totals").alias("function"),
        (~(F.col("n").eqNullSafe(F.col("n2")) & same_sum)).alias("bad"))

    props = read_table(spark, base, "events").select("event_id", "props")
    pairs_py = props.lateralJoin(JsonPairs(F.col("props").outer())).select(
        "event_id", "key", "value")
    members = F.from_json("props", "map<string,string>")
    pairs_jvm = props.where(F.try_parse_json("props").isNotNull()).select(
        "event_id", F.explode(members).alias("key", "value"))
    diff = pairs_py.exceptAll(pairs_jvm).unionByName(pairs_jvm.exceptAll(pairs_py))
    table = pairs_py.select(F.lit("table_json_pairs").alias("function"), F.lit(False).alias(
        "bad")).unionByName(diff.select(F.lit("table_json_pairs").alias("function"),
                                        F.lit(True).alias("bad")))
    return scalar.unionByName(grouped).unionByName(table).groupBy("function").agg(
        F.count_if(~F.col("bad")).alias("n_rows"), F.count_if("bad").alias("n_mismatch"))
