"""RFM jobs over the shop's purchase logs.

``rfm_summary`` reads the dated log (calendar days); ``rfm_summary_elapsed``
reads the timed log (completed 24-hour periods, NaN amounts skipped).  The
``run_*`` functions are the batch jobs: they take input and output paths,
report the input size and write the summary as Parquet.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.dates import parse_datetime
from memberlens.operators.approx import approx_quantiles
from memberlens.operators.distributions import box_stats, value_histogram
from memberlens.operators.lifetime import lifetime_forecast, lifetime_value
from memberlens.operators.rfm import analysis_date, rfm_scores as score, rfm_summary as summarise
from memberlens.operators.rfm import summarise_rows
from memberlens.plans.statements import box_statistics_sql
from memberlens.plans.tables import (
    PURCHASES,
    PURCHASES_SCHEMA,
    purchases,
    table_path,
    timed_purchases,
)
from memberlens.session import materialise, scratch_path
from memberlens.sources.parquet import read_declared, read_source, write_table

log = logging.getLogger(__name__)

MONETARY_DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))

# DuckDB statement of the calendar-day RFM summary over cd_purchases.
RFM_SUMMARY_SQL = """
WITH d AS (SELECT max(date) AS analysis_date FROM cd_purchases),
c AS (
  SELECT id, count(*) AS n, min(date) AS first_date, max(date) AS last_date,
         avg(CAST(spent AS DOUBLE)) AS mean_spent
  FROM cd_purchases WHERE id IS NOT NULL GROUP BY id
)
SELECT CAST(id AS INTEGER) AS customer_id,
       CAST(date_diff('day', first_date, last_date) AS INTEGER) AS recency,
       CAST(date_diff('day', first_date, analysis_date) AS INTEGER) AS "T",
       CAST(n - 1 AS BIGINT) AS frequency,
       mean_spent AS monetary_value
FROM c CROSS JOIN d
WHERE n >= 2
"""

# DuckDB statement of the analysis date and input size.
RFM_ANALYSIS_DATE_SQL = """
SELECT max(date) AS analysis_date, count(*) AS input_rows FROM cd_purchases
"""

# DuckDB statement of the elapsed-day RFM summary over cd_purchase_times.
RFM_SUMMARY_ELAPSED_SQL = """
WITH d AS (SELECT max(date) AS analysis_time FROM cd_purchase_times),
c AS (
  SELECT id, count(*) AS n, min(date) AS first_time, max(date) AS last_time,
         avg(spent) FILTER (WHERE NOT isnan(spent)) AS mean_spent
  FROM cd_purchase_times WHERE id IS NOT NULL GROUP BY id
)
SELECT CAST(id AS BIGINT) AS customer_id,
       CAST((epoch_us(last_time) - epoch_us(first_time)) // 86400000000 AS INTEGER) AS recency,
       CAST((epoch_us(analysis_time) - epoch_us(first_time)) // 86400000000 AS INTEGER) AS "T",
       CAST(n - 1 AS BIGINT) AS frequency,
       mean_spent AS monetary_value
FROM c CROSS JOIN d
WHERE n >= 2
"""

# DuckDB statement of the number of repeat customers per frequency.
RFM_FREQUENCY_HISTOGRAM_SQL = """
SELECT frequency, count(*) AS customers
FROM (SELECT CAST(count(*) - 1 AS BIGINT) AS frequency
      FROM cd_purchases WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2)
GROUP BY frequency
"""

# DuckDB statement of the box statistics of the mean amount per repeat customer.
RFM_MONETARY_BOX_SQL = box_statistics_sql(
    """
    SELECT avg(CAST(spent AS DOUBLE)) AS monetary_value
    FROM cd_purchases WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
    """,
    "monetary_value",
)


# DuckDB statement of the dated purchase log as stored.
PURCHASES_SQL = """
SELECT id, date, cds_bought, spent FROM cd_purchases
"""


def declared_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dated purchase log read with its declared nullable schema."""
    return purchases(spark, data_dir)


def written_rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the RFM batch job into the shared work folder and read its output back."""
    output = scratch_path(spark, "rfm-summary")
    run_rfm_summary(spark, table_path(data_dir, PURCHASES), output)
    return spark.read.parquet(output)


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-day RFM summary of the dated purchase log."""
    return summarise(purchases(spark, data_dir))


def rfm_analysis_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest purchase date over all rows, with the input row count."""
    return analysis_date(purchases(spark, data_dir))


def strict_times(tx: DataFrame) -> DataFrame:
    """Purchases with their times parsed; a text that is no timestamp fails the query."""
    return tx.withColumn("date", parse_datetime(F.col("date"), strict=True))


def rfm_summary_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elapsed-day RFM summary of the timed purchase log, NaN amounts skipped."""
    return summarise(strict_times(timed_purchases(spark, data_dir)), days="elapsed", skip_nan=True)


def rfm_frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many repeat customers have each purchase frequency."""
    return value_histogram(rfm_summary(spark, data_dir), "frequency", "customers")


def rfm_monetary_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of the mean amount per repeat customer."""
    return box_stats(rfm_summary(spark, data_dir), "monetary_value")


def approx_monetary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of the mean amount per repeat customer."""
    deciles = approx_quantiles(
        rfm_summary(spark, data_dir), "monetary_value", MONETARY_DECILES, "value", skip_nan=True
    )
    return deciles.select("p", F.col("value").cast("double").alias("value"))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores and a segment per repeat customer."""
    return score(rfm_summary(spark, data_dir))


def customer_lifetime_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected purchases of every repeat customer in the year after the analysis date."""
    return lifetime_forecast(materialise(rfm_summary(spark, data_dir), "lifetime-summary"))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected amount per purchase and spend in the year after the analysis date, per repeat customer."""
    return lifetime_value(rfm_summary(spark, data_dir))


def _counted(tx: DataFrame) -> tuple[DataFrame, Observation]:
    """``tx`` with its row count observed while the job that writes it runs."""
    seen = Observation("input")
    return tx.observe(seen, F.count(F.lit(1)).alias("rows")), seen


def run_rfm_summary(spark: SparkSession, input_path: str, output_path: str) -> int:
    """Batch job: calendar-day RFM summary from ``input_path`` to ``output_path``.

    Reads the input with its declared nullable schema and writes the
    summary as Parquet, replacing earlier output (the overwrite commits as
    one job, so a rerun after a stop leaves one complete result).  The
    input row count is observed during that same job, not by a separate
    scan, then logged and returned.
    """
    tx = read_declared(spark, input_path, PURCHASES_SCHEMA)
    observed, seen = _counted(tx)
    state_input = observed.where(F.col("id").isNotNull())
    write_table(summarise_rows(state_input, tx), output_path)
    rows = seen.get["rows"]
    log.info("rfm_summary: %d input rows from %s", rows, input_path)
    return rows


def run_rfm_summary_elapsed(spark: SparkSession, input_path: str, output_path: str) -> int:
    """Batch job: elapsed-day RFM summary from ``input_path`` to ``output_path``.

    The input's ``date`` may be stored as a timestamp or as text; text is
    parsed strictly, so the job fails on the first value that is not a
    valid timestamp instead of silently treating it as missing.  The input
    row count is observed while the summary is written, and returned.
    """
    raw = read_source(spark, input_path)
    tx = strict_times(raw).select(
        F.col("id").cast("bigint").alias("id"), "date", F.col("spent").cast("double").alias("spent")
    )
    observed, seen = _counted(tx)
    state_input = observed.where(F.col("id").isNotNull())
    write_table(summarise_rows(state_input, tx, days="elapsed", skip_nan=True), output_path)
    rows = seen.get["rows"]
    log.info("rfm_summary_elapsed: %d input rows from %s", rows, input_path)
    return rows
