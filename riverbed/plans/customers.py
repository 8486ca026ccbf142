"""Customers: the customer file, read as text with a declared schema.

Ids are stripped and cast to integers (blank is NULL, other text fails the
job); the active flag is parsed from the many spellings people write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.logic import parse_bool_text
from riverbed.functions.text import blank_to_null
from riverbed.operators.load import materialize, publish_model
from riverbed.session import warehouse_dir
from riverbed.sources.tables import RAW_CUSTOMERS, load_csv, read_table


def summary(raw: DataFrame) -> DataFrame:
    """One typed row per file row; repeated rows stay repeated."""
    return raw.select(
        blank_to_null(F.col("customer_id")).cast("bigint").alias("customer_id"),
        "first_name", "last_name",
        parse_bool_text(F.col("is_active")).alias("is_active"),
    )


def null_ids(raw: DataFrame) -> DataFrame:
    """File rows whose id is NULL or blank, with the other fields as in the file."""
    return raw.filter(blank_to_null(F.col("customer_id")).isNull()).select("first_name", "last_name", "is_active")


def read_customer_file(spark: SparkSession, path: str) -> DataFrame:
    """The customer CSV file with every field as text (no type inference)."""
    raw = load_csv(spark, path, RAW_CUSTOMERS)
    return raw.select(*[F.nullif(c, F.lit("")).alias(c) for c in raw.columns])


def load_customer_file(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Replace the raw customer table in the folder ``table`` with the records of a CSV file, kept as text."""
    return materialize(read_customer_file(spark, path), table)


def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the customer model; check customer_id not null."""
    raw = read_table(spark, source_dir, "raw_customers")
    path = f"{warehouse_dir(spark, source_dir)}/models/customer_summary"
    return publish_model(summary(raw), path, "customer_summary", [("customer_id", "not_null")])


def customer_null_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows failing the not-null check on customer_id."""
    return null_ids(read_table(spark, source_dir, "raw_customers"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_STRIPPED = "nullif(regexp_replace(customer_id, '^\\s+|\\s+$', '', 'g'), '')"
_FLAG = "lower(regexp_replace(is_active, '^\\s+|\\s+$', '', 'g'))"

CUSTOMER_SUMMARY_SQL = f"""
SELECT CAST({_STRIPPED} AS BIGINT) AS customer_id, first_name, last_name,
       CASE WHEN is_active IS NULL THEN NULL
            WHEN {_FLAG} IN ('true', 'yes', 'on', '1') OR (length({_FLAG}) > 0 AND
                 (starts_with('true', {_FLAG}) OR starts_with('yes', {_FLAG}))) THEN true
            WHEN {_FLAG} IN ('false', 'no', 'off', '0') OR (length({_FLAG}) > 0 AND
                 (starts_with('false', {_FLAG}) OR starts_with('no', {_FLAG}))) THEN false
            ELSE error('invalid boolean text') END AS is_active
FROM raw_customers"""

CUSTOMER_NULL_IDS_SQL = f"SELECT first_name, last_name, is_active FROM raw_customers WHERE {_STRIPPED} IS NULL"
