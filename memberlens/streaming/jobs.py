"""Streaming jobs: RFM state, daily spend, lapses, member deduplication, booking counts, matches and visits.

Each ``start_*`` function starts a Structured Streaming query from a source
path to an output folder with its own checkpoint; progress and state are
recorded there, so a stopped query resumes where it left off without
losing or counting any row twice.  Late rows are welcome: no job drops
rows by a watermark, because every result must equal the batch result over
all rows.  State is one row per key (customer, date or booking group), or
one per distinct row for deduplication.

The aggregating jobs publish their whole result after every batch, in the
columns a reader expects; ``interval`` sets how often.  Each ``read_*``
function returns a job's newest complete result.
The functions taking ``(spark, data_dir)`` run a job over a table until
all its rows are processed and return that result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from memberlens.functions.dates import year_month
from memberlens.operators.rfm import customer_state, summarise_state
from memberlens.plans.quality import DISTINCT_MEMBERS_SQL
from memberlens.plans.rfm import RFM_SUMMARY_SQL
from memberlens.plans.tables import (
    INSURANCE,
    MEMBERS,
    PURCHASES,
    PURCHASES_SCHEMA,
    TRAVEL,
    table_path,
)
from memberlens.streaming.updates import (
    KEEP_SEEN_FILES,
    read_or_empty,
    read_parquet_stream,
    read_result,
    result_writer,
    run_to_end,
    stream_folder,
    whole_result_writer,
)

MEMBER_SCHEMA = (
    "hashed_klantnummer string, lidsoort string, hashed_hoofdlid_klantnummer string, leeftijd int, "
    "postcode_6p string, eerste_verenigingsdatum string, lidmaatschapskanaal string, kaartkleur string"
)
BOOKING_SCHEMA = (
    "boekingsnummer bigint, hashed_klantnummer string, boekingsdatum timestamp_ntz, "
    "reiscategorie string, reisproduct string"
)


# DuckDB statement of purchase rows and amount per date.
DAILY_SPEND_SQL = """
SELECT date, count(*) AS purchases,
       sum(CAST(spent AS DOUBLE)) AS amount
FROM cd_purchases WHERE date IS NOT NULL GROUP BY date
"""


# DuckDB statement of distinct bookings per booking month and raw category.
BOOKING_COUNTS_SQL = """
SELECT strftime(boekingsdatum, '%Y-%m') AS booking_month, reiscategorie, count(DISTINCT boekingsnummer) AS bookings
FROM travel_bookings WHERE boekingsdatum IS NOT NULL GROUP BY 1, 2
"""


# DuckDB statements of the results the RFM and deduplication streams converge to.
RFM_SUMMARY_STREAM_SQL = RFM_SUMMARY_SQL
MEMBER_DEDUP_STREAM_SQL = DISTINCT_MEMBERS_SQL


INTERVAL = "30 seconds"


def _start(frame: DataFrame, name: str, output: str, checkpoint: str, mode: str, available_now: bool,
           interval: str, keys: list[str] | None = None,
           publish: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Start ``frame``: into a result table, keyed by ``keys`` unless batches are complete, or appended as Parquet."""
    writer = frame.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    if keys:
        return writer.foreachBatch(result_writer(output, keys, publish)).start()
    if mode == "complete":
        return writer.foreachBatch(whole_result_writer(output)).start()
    return writer.format("parquet").option("path", output).start()


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


# RFM summary -----------------------------------------------------------------

def _rfm_state(rows: DataFrame) -> DataFrame:
    return customer_state(rows, "id", "date", "spent", skip_nan=False)


def _summary(state: DataFrame) -> DataFrame:
    """The summary of all customers; its analysis date is the latest of every row, unkeyed ones included."""
    return summarise_state(state, "id", "calendar")


def start_rfm_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None,
                     interval: str = INTERVAL) -> StreamingQuery:
    """Keep the calendar-day RFM summary current as purchase files arrive.

    The state per customer (rows, first and last date, amount sum and
    count) combines associatively, so late rows simply update it.
    Rows without a customer form one group too: they do not enter the
    summary but their dates can move the analysis date.
    """
    rows = read_parquet_stream(spark, source, PURCHASES_SCHEMA, max_files_per_trigger)
    return _start(_rfm_state(rows), "rfm_summary", output, checkpoint, "update", available_now, interval, ["id"],
                  _summary)


def read_rfm_stream(spark: SparkSession, output: str) -> DataFrame:
    """The newest calendar-day RFM summary."""
    return read_result(spark, output, _summary(_rfm_state(_empty(spark, PURCHASES_SCHEMA))).schema)


def rfm_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dated purchase log through the RFM state job; return the summary."""
    source = table_path(data_dir, PURCHASES)
    folder = stream_folder(spark, "rfm_summary", source, _rfm_state(_empty(spark, PURCHASES_SCHEMA)).schema.simpleString())
    run_to_end(start_rfm_stream(spark, source, f"{folder}/state", f"{folder}/checkpoint"))
    return read_rfm_stream(spark, f"{folder}/state")


# Daily spend -----------------------------------------------------------------

def _daily(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(F.col("spent").cast("double")).alias("amount")
    )


def start_daily_spend_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None,
                             interval: str = INTERVAL) -> StreamingQuery:
    """Keep purchase rows and amount per date current as purchase files arrive."""
    rows = read_parquet_stream(spark, source, PURCHASES_SCHEMA, max_files_per_trigger)
    return _start(_daily(rows), "daily_spend", output, checkpoint, "update", available_now, interval, ["date"])


def read_daily_spend_stream(spark: SparkSession, output: str) -> DataFrame:
    """The newest purchases and amount per date."""
    return read_result(spark, output, _daily(_empty(spark, PURCHASES_SCHEMA)).schema)


def daily_spend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dated purchase log through the daily spend job; return the totals."""
    source = table_path(data_dir, PURCHASES)
    folder = stream_folder(spark, "daily_spend", source, _daily(_empty(spark, PURCHASES_SCHEMA)).schema.simpleString())
    run_to_end(start_daily_spend_stream(spark, source, f"{folder}/state", f"{folder}/checkpoint"))
    return read_daily_spend_stream(spark, f"{folder}/state")


# Member deduplication --------------------------------------------------------

def _distinct_batches(path: str):
    """``foreachBatch`` function writing each batch's distinct rows to ``path/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def _start_distinct_batches(spark: SparkSession, rows: DataFrame, name: str, checkpoint: str,
                            available_now: bool, interval: str) -> tuple[StreamingQuery, DataFrame]:
    """First stage: log each micro-batch's distinct rows; return the query and a stream of the log.

    The batch ``distinct()`` combines copies map-side, so a row repeated
    millions of times in one batch is one row in the log.  The log is read
    back as a stream for a stateful second stage; a replayed batch only
    repeats rows that stage drops.  With ``available_now`` the first stage
    finishes before the log is read.
    """
    batches = f"{checkpoint}/distinct-batches"
    # An empty, typed part lets the second stage start before any batch is written.
    spark.createDataFrame([], rows.schema).write.mode("ignore").parquet(f"{batches}/batch=-1")
    writer = rows.writeStream.queryName(f"{name}_batches").option("checkpointLocation", f"{checkpoint}/first")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.foreachBatch(_distinct_batches(batches)).start()
    if available_now:
        run_to_end(query)
    log_schema = StructType(rows.schema.fields + [StructField("batch", LongType())])
    logged = spark.readStream.schema(log_schema).option("maxFileAge", KEEP_SEEN_FILES).parquet(batches)
    return query, logged.select(*rows.columns)


def start_member_dedup_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                              available_now: bool = True, max_files_per_trigger: int | None = None,
                              interval: str = INTERVAL) -> list[StreamingQuery]:
    """Append each member row not seen before to ``output``.

    Two queries: the first logs every micro-batch's distinct rows (copies
    combined map-side, see :func:`_start_distinct_batches`); the second
    keeps the rows seen so far as state and appends the new ones to
    ``output`` through the Parquet file sink, which commits each batch in
    its own log: exactly once across restarts.
    """
    rows = read_parquet_stream(spark, source, MEMBER_SCHEMA, max_files_per_trigger)
    first, logged = _start_distinct_batches(spark, rows, "member_dedup", checkpoint, available_now, interval)
    second = _start(logged.dropDuplicates(), "member_dedup", output, f"{checkpoint}/second", "append", available_now,
                    interval)
    return [first, second]


def read_member_dedup_stream(spark: SparkSession, output: str) -> DataFrame:
    """The distinct member rows written so far."""
    return read_or_empty(spark, output, _empty(spark, MEMBER_SCHEMA).schema)


def member_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the member extract through the deduplication job; return its output."""
    source = table_path(data_dir, MEMBERS)
    folder = stream_folder(spark, "member_dedup", source, f"{MEMBER_SCHEMA}|distinct batches")
    run_to_end(start_member_dedup_stream(spark, source, f"{folder}/rows", f"{folder}/checkpoint"))
    return read_member_dedup_stream(spark, f"{folder}/rows")


# Booking counts --------------------------------------------------------------

def _dated_bookings(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("boekingsdatum").isNotNull()).select(
        year_month(F.col("boekingsdatum"), None).alias("booking_month"), "reiscategorie", "boekingsnummer"
    )


def _booking_counts(dated: DataFrame) -> DataFrame:
    return dated.dropDuplicates(["boekingsnummer"]).groupBy("booking_month", "reiscategorie").agg(
        F.count(F.lit(1)).alias("bookings")
    )


def start_booking_counts_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                                available_now: bool = True, max_files_per_trigger: int | None = None,
                                interval: str = INTERVAL) -> list[StreamingQuery]:
    """Keep distinct bookings per booking month and travel category current.

    A booking number is counted once however often it arrives: repeated
    rows are copies, so deduplicating on the number before counting gives
    distinct bookings per group.  The first of two queries logs each
    micro-batch's distinct (month, category, booking) rows, combining
    copies map-side; the second deduplicates booking numbers with state
    and publishes the counts.
    """
    rows = read_parquet_stream(spark, source, BOOKING_SCHEMA, max_files_per_trigger)
    first, logged = _start_distinct_batches(spark, _dated_bookings(rows), "booking_counts", checkpoint, available_now, interval)
    second = _start(_booking_counts(logged), "booking_counts", output, f"{checkpoint}/second", "update",
                    available_now, interval, ["booking_month", "reiscategorie"])
    return [first, second]


def read_booking_counts_stream(spark: SparkSession, output: str) -> DataFrame:
    """The newest distinct bookings per month and category."""
    return read_result(spark, output, _booking_counts(_dated_bookings(_empty(spark, BOOKING_SCHEMA))).schema)


def booking_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the travel bookings through the booking count job; return the counts."""
    source = table_path(data_dir, TRAVEL)
    layout = _booking_counts(_dated_bookings(_empty(spark, BOOKING_SCHEMA))).schema.simpleString()
    folder = stream_folder(spark, "booking_counts", source, f"{layout}|distinct batches")
    run_to_end(start_booking_counts_stream(spark, source, f"{folder}/state", f"{folder}/checkpoint"))
    return read_booking_counts_stream(spark, f"{folder}/state")


# Lapses ----------------------------------------------------------------------

# Days without a purchase after which a customer has lapsed.
LAPSE_DAYS = 365


def _purchase_days(rows: DataFrame) -> DataFrame:
    """Per customer the days with a purchase; rows without a customer keep only their latest date."""
    dated = rows.where(F.col("date").isNotNull())
    return dated.groupBy("id").agg(F.collect_set(F.when(F.col("id").isNotNull(), F.col("date"))).alias("days"), F.max("date").alias("latest"))


def _lapses(state: DataFrame) -> DataFrame:
    """One row per purchase day after which a customer bought nothing for over ``LAPSE_DAYS``."""
    today = state.agg(F.max("latest")).scalar()
    days = state.where(F.col("id").isNotNull()).select(F.col("id").alias("customer_id"), F.sort_array("days").alias("days"))
    bought = days.select("customer_id", "days", F.posexplode("days").alias("at", "last_purchase"))
    returned = F.get("days", F.col("at") + 1)
    found = bought.select("customer_id", "last_purchase", returned.alias("returned")).withColumn("today", today)
    return found.where(F.datediff(F.coalesce("returned", "today"), "last_purchase") > LAPSE_DAYS).drop("today")


def start_lapse_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       interval: str = INTERVAL) -> StreamingQuery:
    """Keep an alert for every customer who bought nothing for a year, as purchase files arrive.

    The state per customer is the set of days with a purchase, a few thousand
    at most however many rows there are.  Alerts appear as the log's latest
    date advances; one that a late row disproves leaves the next result.
    """
    rows = read_parquet_stream(spark, source, PURCHASES_SCHEMA, max_files_per_trigger)
    return _start(_purchase_days(rows), "purchase_lapse", output, checkpoint, "update", available_now, interval, ["id"], _lapses)


def read_lapse_stream(spark: SparkSession, output: str) -> DataFrame:
    """The newest lapse alerts."""
    return read_result(spark, output, _lapses(_purchase_days(_empty(spark, PURCHASES_SCHEMA))).schema)


def purchase_lapse_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dated purchase log through the lapse job; return the alerts."""
    source = table_path(data_dir, PURCHASES)
    folder = stream_folder(spark, "purchase_lapse", source, _purchase_days(_empty(spark, PURCHASES_SCHEMA)).schema.simpleString())
    run_to_end(start_lapse_stream(spark, source, f"{folder}/state", f"{folder}/checkpoint"))
    return read_lapse_stream(spark, f"{folder}/state")


# Bookings and policies -------------------------------------------------------

POLICY_SCHEMA = "hashed_klantnummer string, product string, startdatum date, einddatum date"
# Days after a booking within which a policy must start to be credited to it.
CREDIT_DAYS = 90


def _credited(bookings: DataFrame, policies: DataFrame) -> DataFrame:
    """Policies that a member starts up to ``CREDIT_DAYS`` after one of their bookings; the inputs have no repeats."""
    booked = bookings.select("boekingsnummer", F.col("hashed_klantnummer").alias("member"), F.col("boekingsdatum").cast("date").alias("booked"))
    started = policies.select("hashed_klantnummer", "product", "startdatum", "einddatum")
    after = F.col("startdatum").between(F.col("booked"), F.date_add("booked", CREDIT_DAYS))
    return booked.join(started, (F.col("member") == F.col("hashed_klantnummer")) & after).select(
        "boekingsnummer", "product", "startdatum", "einddatum"
    )


def start_booking_policy_stream(spark: SparkSession, bookings: str, policies: str, output: str, checkpoint: str,
                                available_now: bool = True, max_files_per_trigger: int | None = None,
                                interval: str = INTERVAL) -> list[StreamingQuery]:
    """Append a row to ``output`` for every policy that follows a travel booking within 90 days.

    Both sides are kept as state for good, as either may be late by any time.
    Repeats are dropped before they meet, so every match is written once, also
    across restarts.
    """
    queries, sides = [], []
    for name, source, schema in (("bookings", bookings, BOOKING_SCHEMA), ("policies", policies, POLICY_SCHEMA)):
        rows = read_parquet_stream(spark, source, schema, max_files_per_trigger).where("hashed_klantnummer IS NOT NULL")
        query, logged = _start_distinct_batches(spark, rows, f"booking_policy_{name}", f"{checkpoint}/{name}", available_now, interval)
        queries.append(query)
        sides.append(logged.dropDuplicates())
    return [*queries, _start(_credited(*sides), "booking_policy", output, f"{checkpoint}/matches", "append", available_now, interval)]


def read_booking_policy_stream(spark: SparkSession, output: str) -> DataFrame:
    """The matches written so far."""
    return read_or_empty(spark, output, _credited(_empty(spark, BOOKING_SCHEMA), _empty(spark, POLICY_SCHEMA)).schema)


def booking_policy_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream travel bookings and insurance policies through the matching job; return the matches."""
    sources = [table_path(data_dir, name) for name in (TRAVEL, INSURANCE)]
    folders = [stream_folder(spark, f"booking_policy_{i}", source) for i, source in enumerate(sources)]
    # A job over two sources starts afresh when the files of either were replaced.
    folder = f"{folders[0]}/{folders[1].rsplit('/', 2)[-2]}-{folders[1].rsplit('/', 1)[-1]}"
    run_to_end(start_booking_policy_stream(spark, *sources, f"{folder}/matches", f"{folder}/checkpoint"))
    return read_booking_policy_stream(spark, f"{folder}/matches")


# Visits ----------------------------------------------------------------------

EVENTS = "events"
EVENT_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
VISIT_GAP = "30 minutes"


def _visits(events: DataFrame) -> DataFrame:
    """Events of a user at most ``VISIT_GAP`` apart, as one row per visit."""
    known = events.where("user_id IS NOT NULL AND ts IS NOT NULL")
    window = F.session_window("ts", VISIT_GAP)
    return known.groupBy("user_id", window).agg(
        F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"), F.count(F.lit(1)).alias("events")
    ).select("user_id", "visit_start", "visit_end", "events")


def start_event_sessions_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                                available_now: bool = True, max_files_per_trigger: int | None = None,
                                interval: str = INTERVAL) -> list[StreamingQuery]:
    """Keep the visits of every user current as event files arrive.

    No event is too late: it can lengthen a visit or join two into one, and the
    visits that it replaces leave the result, which is published whole.
    """
    rows = read_parquet_stream(spark, source, EVENT_SCHEMA, max_files_per_trigger)
    first, logged = _start_distinct_batches(spark, rows, "event_sessions", checkpoint, available_now, interval)
    second = _start(_visits(logged.dropDuplicates()), "event_sessions", output, f"{checkpoint}/second", "complete", available_now, interval)
    return [first, second]


def read_event_sessions_stream(spark: SparkSession, output: str) -> DataFrame:
    """The newest visits."""
    return read_result(spark, output, _visits(_empty(spark, EVENT_SCHEMA)).schema)


def event_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events through the visit job; return the visits."""
    source = table_path(data_dir, EVENTS)
    folder = stream_folder(spark, "event_sessions", source, EVENT_SCHEMA)
    run_to_end(start_event_sessions_stream(spark, source, f"{folder}/state", f"{folder}/checkpoint"))
    return read_event_sessions_stream(spark, f"{folder}/state")
