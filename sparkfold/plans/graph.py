"""Linking payer accounts through shared device fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.functions.json import json_string, parse_object
from sparkfold.operators.components import connected_components
from sparkfold.session import shared_dir
from sparkfold.sources.tables import read_table


def account_device_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Accounts linked by a shared device fingerprint, labelled by their smallest account id."""
    p = read_table(spark, base, "payments").where(F.col("account_id").isNotNull()).select(
        "account_id", json_string(parse_object("payload"), "$.device.fp").alias("fp"))
    # kept, and filtered only then, so that each payload is parsed once
    shared_dir(spark)
    uses = p.distinct().checkpoint().where(F.col("fp").isNotNull())
    # a device's accounts all link to the smallest of them, not to one another
    first = uses.groupBy("fp").agg(F.min("account_id").alias("first_account"))
    labels = connected_components(uses.join(first, "fp"), "account_id", "first_account")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "component").where(F.col("cluster_size") >= 2)
            .select(F.col("node").alias("account_id"), F.col("component").alias("cluster_id"), "cluster_size"))
