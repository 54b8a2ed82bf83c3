"""Queries over the dated purchase log: months, cohorts, retention, top buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.dates import year_month
from memberlens.operators.approx import approx_distinct
from memberlens.operators.purchases import (
    cohort_retention,
    first_purchase_cohort as first_cohort,
    month_totals,
    purchase_null_counts as null_counts,
    top_customers,
)
from memberlens.plans.tables import purchases

# DuckDB statement of the monthly purchase totals.
PURCHASE_MONTH_TOTALS_SQL = """
SELECT strftime(date, '%Y-%m') AS month, count(*) AS purchases,
       count(DISTINCT id) AS customers,
       sum(CAST(spent AS DOUBLE)) AS amount
FROM cd_purchases WHERE date IS NOT NULL GROUP BY 1
"""

# DuckDB statement of customers per month of first purchase.
FIRST_PURCHASE_COHORT_SQL = """
SELECT strftime(first_date, '%Y-%m') AS cohort_month, count(*) AS customers
FROM (SELECT id, min(date) AS first_date FROM cd_purchases
      WHERE id IS NOT NULL AND date IS NOT NULL GROUP BY id)
GROUP BY 1
"""

# DuckDB statement of the cohort retention matrix.
PURCHASE_COHORT_RETENTION_SQL = """
WITH r AS (SELECT id, year(date) * 12 + month(date) - 1 AS m FROM cd_purchases
           WHERE id IS NOT NULL AND date IS NOT NULL),
f AS (SELECT id, min(m) AS c FROM r GROUP BY id)
SELECT printf('%04d-%02d', f.c // 12, f.c % 12 + 1) AS cohort_month,
       CAST(r.m - f.c AS INTEGER) AS month_offset,
       count(DISTINCT r.id) AS active_customers
FROM r JOIN f USING (id)
GROUP BY f.c, r.m - f.c
"""

# DuckDB statement of the twenty customers with the most purchase rows.
TOP_CUSTOMERS_BY_PURCHASES_SQL = """
SELECT id AS customer_id, count(*) AS purchases,
       sum(CAST(spent AS DOUBLE)) AS amount
FROM cd_purchases WHERE id IS NOT NULL GROUP BY id
ORDER BY purchases DESC, customer_id ASC LIMIT 20
"""

# DuckDB statement of the missing values per column of the purchase log.
PURCHASE_NULL_COUNTS_SQL = """
SELECT column_name, null_count, (SELECT count(*) FROM cd_purchases) AS row_count FROM (
  SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_count FROM cd_purchases
  UNION ALL SELECT 'date', count(*) FILTER (WHERE date IS NULL) FROM cd_purchases
  UNION ALL SELECT 'cds_bought', count(*) FILTER (WHERE cds_bought IS NULL) FROM cd_purchases
  UNION ALL SELECT 'spent', count(*) FILTER (WHERE spent IS NULL OR isnan(spent)) FROM cd_purchases
)
"""


def purchase_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct customers and amount per purchase month."""
    return month_totals(purchases(spark, data_dir))


def first_purchase_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per month of their first dated purchase."""
    return first_cohort(purchases(spark, data_dir))


def purchase_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers per first-purchase month and months since it."""
    return cohort_retention(purchases(spark, data_dir))


def top_customers_by_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty customers with the most purchase rows; ties to the smaller id."""
    return top_customers(purchases(spark, data_dir), k=20)


def purchase_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the dated purchase log (NaN counts as missing)."""
    return null_counts(purchases(spark, data_dir))


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per purchase month."""
    tx = purchases(spark, data_dir)
    keyed = tx.where(F.col("id").isNotNull() & F.col("date").isNotNull()).select(
        year_month(F.col("date"), None).alias("month"), "id"
    )
    return approx_distinct(keyed, "id", ["month"], "customers_estimate")
