"""Recency, frequency and monetary value (RFM) per repeat customer.

The summary follows the inputs of the Pareto/NBD and BG/NBD customer
models: for each customer with at least two purchase rows,

* ``recency``: days from the first to the last purchase (the model's
  ``t_x``, not days since the last purchase);
* ``T``: days from the first purchase to the analysis date, the latest
  purchase date in the whole log;
* ``frequency``: purchase rows minus one (repeat purchases);
* ``monetary_value``: mean amount over all of the customer's rows.

Rows are never deduplicated: a same-day repeat is a repeat purchase, and
rows with a missing date or amount still count towards ``frequency``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.functions.dates import days_between
from memberlens.operators.constants import attach_row

RFM_COLUMNS = ["customer_id", "recency", "T", "frequency", "monetary_value"]


def analysis_date(tx: DataFrame, time: str = "date") -> DataFrame:
    """One row: ``analysis_date`` (latest non-null time) and ``input_rows``.

    Every row counts, including rows with no customer, so a one-time buyer
    or an unkeyed row can set the date.
    """
    return tx.agg(
        F.max(time).alias("analysis_date"),
        F.count(F.lit(1)).alias("input_rows"),
    )


def customer_state(tx: DataFrame, customer: str = "id", time: str = "date",
                   amount: str = "spent", skip_nan: bool = False) -> DataFrame:
    """Per-customer running aggregates from which the summary is derived.

    Columns: the key, ``rows`` (all rows), ``first_time``, ``last_time``,
    ``amount_sum`` and ``amount_count`` over the amounts that are not null;
    with ``skip_nan`` NaN amounts are left out like nulls.  These combine
    associatively, so a stream can keep them as state.  Rows with a null key
    form one group, kept so the caller can take the analysis date over all
    rows.
    """
    value: Column = F.col(amount).cast("double")
    if skip_nan:
        value = F.when(~F.isnan(value), value)
    return tx.groupBy(customer).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
        F.sum(value).alias("amount_sum"),
        F.count(value).alias("amount_count"),
    )


def summarise_state(state: DataFrame, customer: str = "id", days: str = "calendar",
                    as_of: Column | None = None) -> DataFrame:
    """Turn :func:`customer_state` rows into the RFM summary.

    ``as_of`` is the analysis date; by default the latest ``last_time``
    over all groups, the null-key group included, as a scalar subquery
    that Spark evaluates once and inlines as a constant.
    """
    repeat = state.where(F.col(customer).isNotNull() & (F.col("rows") >= 2))
    if as_of is None:
        as_of = state.agg(F.max("last_time")).scalar()
    return repeat.select(
        F.col(customer).alias("customer_id"),
        days_between("first_time", "last_time", days).alias("recency"),
        days_between(F.col("first_time"), as_of, days).alias("T"),
        (F.col("rows") - 1).cast("long").alias("frequency"),
        F.try_divide("amount_sum", "amount_count").alias("monetary_value"),
    )


def rfm_summary(
    tx: DataFrame,
    customer: str = "id",
    time: str = "date",
    amount: str = "spent",
    days: str = "calendar",
    skip_nan: bool = False,
) -> DataFrame:
    """RFM summary: one row per customer with two or more rows.

    ``days="calendar"`` counts calendar days; ``days="elapsed"`` counts
    completed 24-hour periods.  With ``skip_nan=False`` a NaN amount makes
    the mean NaN; with ``skip_nan=True`` NaN amounts are left out like nulls.

    The plan is one hash aggregate on the customer key (partial
    aggregation absorbs hot keys such as shared accounts before the
    shuffle) and a scalar subquery for the analysis date: a global max
    over the time column alone, which reads one column and shuffles one
    row per task.  Rows with a null key are dropped from the output but do
    take part in the analysis date.
    """
    return summarise_rows(tx.where(F.col(customer).isNotNull()), tx, customer, time, amount, days, skip_nan)


def summarise_rows(keyed: DataFrame, every_row: DataFrame, customer: str = "id", time: str = "date",
                   amount: str = "spent", days: str = "calendar", skip_nan: bool = False) -> DataFrame:
    """RFM summary of ``keyed`` rows, with the analysis date taken over ``every_row``.

    ``keyed`` holds the rows with a customer; ``every_row`` all rows,
    unkeyed ones included, which only set the analysis date.
    """
    state = customer_state(keyed, customer, time, amount, skip_nan)
    as_of = every_row.agg(F.max(time)).scalar()
    return summarise_state(state, customer, days, as_of)


# Quantile levels that split customers into five score bands.
QUINTILES = (0.2, 0.4, 0.6, 0.8)
# Summary size of the cut-point sketch: rank error at most n / accuracy.
CUT_ACCURACY = 10_000


def _band(value: Column, cuts: Column, count: int) -> Column:
    """1 plus the number of the ``count`` cut points strictly below ``value``; null for null or NaN."""
    below = sum((F.when(cuts[i] < value, 1).otherwise(0) for i in range(count)), F.lit(0))
    return F.when(value.isNotNull() & ~F.isnan(value.cast("double")), below + 1).cast("int")


def rfm_scores(summary: DataFrame, accuracy: int = CUT_ACCURACY) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5, and a segment name.

    ``days_since_last`` is ``T - recency``, the days from a customer's last
    purchase to the analysis date; fewer days score higher.  More
    purchases and a higher mean amount score higher.  Cut points are the
    20th, 40th, 60th and 80th percentiles of each measure over all repeat
    customers, from one pass of mergeable quantile sketches; each customer's score is then a comparison with
    them, so no step orders the whole table.  The cut points are one global
    aggregate, computed once and attached to every row.  Tied values always get the
    same score.

    Segments follow the recency and frequency scores: ``champions`` (both
    4 or 5), ``loyal`` (both at least 3), ``promising`` (recent but few
    purchases), ``at_risk`` (frequent but long ago), ``hibernating`` (both
    at most 2) and ``needs_attention`` for the rest.
    """
    measures = summary.select(
        "customer_id",
        (F.col("T") - F.col("recency")).alias("days_since_last"),
        "frequency",
        "monetary_value",
    )
    levels = list(QUINTILES)
    cuts = measures.agg(
        F.percentile_approx("days_since_last", levels, accuracy).alias("_r_cuts"),
        F.percentile_approx("frequency", levels, accuracy).alias("_f_cuts"),
        F.percentile_approx(
            F.when(~F.isnan("monetary_value"), F.col("monetary_value")), levels, accuracy
        ).alias("_m_cuts"),
    )
    with_cuts = attach_row(measures, cuts)
    r_band = _band(F.col("days_since_last"), F.col("_r_cuts"), len(levels))
    scored = with_cuts.select(
        "customer_id",
        "days_since_last",
        "frequency",
        "monetary_value",
        (F.lit(len(levels) + 2) - r_band).cast("int").alias("r_score"),
        _band(F.col("frequency"), F.col("_f_cuts"), len(levels)).alias("f_score"),
        _band(F.col("monetary_value"), F.col("_m_cuts"), len(levels)).alias("m_score"),
    )
    r, f = F.col("r_score"), F.col("f_score")
    segment = (
        F.when(r.isNull() | f.isNull(), F.lit(None))
        .when((r >= 4) & (f >= 4), "champions")
        .when((r >= 3) & (f >= 3), "loyal")
        .when((r >= 4) & (f <= 2), "promising")
        .when((r <= 2) & (f >= 3), "at_risk")
        .when((r <= 2) & (f <= 2), "hibernating")
        .otherwise("needs_attention")
    )
    return scored.withColumn("segment", segment)
