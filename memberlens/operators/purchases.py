"""Purchase-log views: monthly totals, first-purchase cohorts, retention, top buyers.

Purchase logs are keyed by customer and can be heavily skewed (a shared
till account can hold a tenth of all rows).  Each view therefore first
reduces rows to one per (customer, month) or per customer with a hash
aggregate, which combines a hot key map-side, before anything is joined
or windowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.functions.dates import year_month
from memberlens.operators.profile import null_counts


def month_totals(tx: DataFrame, customer: str = "id", time: str = "date", amount: str = "spent") -> DataFrame:
    """``(month, purchases, customers, amount)`` per ``yyyy-MM`` with rows.

    Rows with a null date are left out; every other row counts.
    ``customers`` counts distinct non-null keys and ``amount`` sums
    non-null amounts (null when there are none).
    """
    dated = tx.where(F.col(time).isNotNull()).select(
        year_month(F.col(time), None).alias("month"), customer, F.col(amount).cast("double").alias("_amount")
    )
    per_customer = dated.groupBy("month", customer).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("_amount").alias("_amount")
    )
    return per_customer.groupBy("month").agg(
        F.sum("_rows").cast("long").alias("purchases"),
        F.count(customer).alias("customers"),
        F.sum("_amount").alias("amount"),
    )


def _customer_months(tx: DataFrame, customer: str, time: str) -> DataFrame:
    """Distinct (customer, month index) pairs of keyed, dated rows."""
    keyed = tx.where(F.col(customer).isNotNull() & F.col(time).isNotNull())
    month_index = (F.year(time) * 12 + F.month(time) - 1).alias("_month")
    return keyed.select(customer, month_index).distinct()


def _month_label(index: str) -> F.Column:
    year = F.floor(F.col(index) / 12).cast("int")
    month = (F.col(index) % 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, month)


def first_purchase_cohort(tx: DataFrame, customer: str = "id", time: str = "date") -> DataFrame:
    """``(cohort_month, customers)``: customers by month of their first dated row.

    One aggregate per customer takes the earliest month (combined map-side,
    so a shared account is cheap), then one more counts customers per month.
    """
    keyed = tx.where(F.col(customer).isNotNull() & F.col(time).isNotNull())
    first = keyed.groupBy(customer).agg(F.min(F.year(time) * 12 + F.month(time) - 1).alias("_cohort"))
    return first.groupBy("_cohort").agg(F.count(F.lit(1)).alias("customers")).select(
        _month_label("_cohort").alias("cohort_month"), "customers"
    )


def cohort_retention(tx: DataFrame, customer: str = "id", time: str = "date") -> DataFrame:
    """``(cohort_month, month_offset, active_customers)`` retention matrix.

    A customer's cohort is the month of its first dated row; each month
    with a purchase counts it once at that month's offset.  The cohort is a
    window minimum over the customer's distinct months (at most one row per
    month, so a hot account stays small).
    """
    months = _customer_months(tx, customer, time)
    cohort = F.min("_month").over(Window.partitionBy(customer))
    offsets = months.withColumn("_cohort", cohort).withColumn("month_offset", (F.col("_month") - F.col("_cohort")).cast("int"))
    return offsets.groupBy("_cohort", "month_offset").agg(F.count(F.lit(1)).alias("active_customers")).select(
        _month_label("_cohort").alias("cohort_month"), "month_offset", "active_customers"
    )


def top_customers(tx: DataFrame, k: int = 20, customer: str = "id", amount: str = "spent") -> DataFrame:
    """The ``k`` customers with most rows; ties go to the smaller key."""
    per_customer = tx.where(F.col(customer).isNotNull()).groupBy(customer).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(F.col(amount).cast("double")).alias("amount")
    )
    top = per_customer.orderBy(F.col("purchases").desc(), F.col(customer).asc()).limit(k)
    return top.select(F.col(customer).alias("customer_id"), "purchases", "amount")


def purchase_null_counts(tx: DataFrame) -> DataFrame:
    """``(column_name, null_count, row_count)``; NaN counts as missing for floats."""
    nulls = null_counts(tx, with_row_count=True)
    return nulls.select("column_name", F.col("null_count").cast("long"), "row_count")
