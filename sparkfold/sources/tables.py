"""Table loading with declared schemas.

Every table is read with its schema declared rather than inferred, so a scan
never samples files and a malformed file fails loudly instead of silently
changing types.  Callers pass the folder that holds ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
        "l_linestatus string, l_shipdate timestamp_ntz"
    ),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "payments": (
        "payment_id bigint, event_time timestamp_ntz, received_at timestamp_ntz, account_id bigint, "
        "merchant_id bigint, amount_minor bigint, currency string, status string, channel string, "
        "billing struct<country:string,postal_code:string>, tags array<string>, payload string"
    ),
    "settlements": (
        "settlement_id bigint, payment_id bigint, kind string, amount_minor bigint, currency string, "
        "settled_at timestamp_ntz, batch_file string"
    ),
    "wallet_payments": (
        "wallet_payment_id bigint, event_time timestamp_ntz, received_at timestamp_ntz, account_id bigint, "
        "merchant_id bigint, amount_minor bigint, currency string, status string"
    ),
    "accounts": (
        "account_id bigint, email string, display_name string, country string, risk_tier string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "account_changes": (
        "change_id bigint, account_id bigint, op string, changed_at timestamp_ntz, email string, "
        "display_name string, country string, risk_tier string"
    ),
    "merchants": (
        "merchant_id bigint, name string, category_code string, country string, fee_plan string, "
        "onboarded_at timestamp_ntz"
    ),
    "fx_rates": "currency string, quoted_at timestamp_ntz, usd_rate double",
    "fee_bands": (
        "band_id int, channel string, min_usd double, max_usd double, pct_fee double, fixed_fee_usd double"
    ),
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base`` (a folder of ``<name>.parquet``)."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
