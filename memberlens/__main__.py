"""Command line for the batch jobs: ``python -m memberlens JOB ARGS...``.

Every job takes its input and output locations as arguments and writes
Parquet, replacing earlier output.  Run ``python -m memberlens --help`` for
the list of jobs.
"""

from __future__ import annotations

import argparse
import logging
import sys

from memberlens.plans import members, products, profile, quality, rfm
from memberlens.streaming import jobs as streams
from memberlens.streaming.updates import run_to_end
from memberlens.plans.tables import GOLF, INSURANCE, TRAVEL
from memberlens.session import build_session

EXTRACTS = {"travel": TRAVEL, "golf": GOLF, "insurance": INSURANCE}
STREAMS = {
    "rfm": streams.start_rfm_stream,
    "daily-spend": streams.start_daily_spend_stream,
    "member-dedup": streams.start_member_dedup_stream,
    "booking-counts": streams.start_booking_counts_stream,
}


def parser() -> argparse.ArgumentParser:
    cli = argparse.ArgumentParser(prog="memberlens", description=__doc__.splitlines()[0])
    cli.add_argument("--master", help="Spark master; left to spark-submit when omitted")
    cli.add_argument("--shuffle-partitions", type=int, help="initial shuffle partitions before adaptive coalescing")
    jobs = cli.add_subparsers(dest="job", required=True)

    for name, help_text in [("rfm-summary", "calendar-day RFM summary of a dated purchase log"),
                            ("rfm-summary-elapsed", "elapsed-day RFM summary of a timed purchase log")]:
        job = jobs.add_parser(name, help=help_text)
        job.add_argument("input_path")
        job.add_argument("output_path")

    job = jobs.add_parser("standardise-members", help="standardised member table")
    job.add_argument("data_dir")
    job.add_argument("output_path")
    job.add_argument("--unmapped-path", help="where to write the raw values the dictionary lacks")
    job.add_argument("--dictionary-json", help="a JSON dictionary to use instead of the translations table")

    job = jobs.add_parser("standardise-extract", help="standardised travel, golf or insurance extract")
    job.add_argument("extract", choices=sorted(EXTRACTS))
    job.add_argument("data_dir")
    job.add_argument("output_path")

    job = jobs.add_parser("label-codes", help="fit and keep the category label codes")
    job.add_argument("data_dir")
    job.add_argument("output_path")

    job = jobs.add_parser("member-profile", help="every member profile table, one folder each")
    job.add_argument("data_dir")
    job.add_argument("output_dir")

    job = jobs.add_parser("check-join-dates", help="quarantine member rows with an invalid join date")
    job.add_argument("data_dir")
    job.add_argument("quarantine_path")
    job.add_argument("--strict", action="store_true", help="fail when any join date is invalid")

    job = jobs.add_parser("source-inventory", help="preview and count the raw club extracts")
    job.add_argument("data_dir")

    job = jobs.add_parser("stream", help="keep a streaming result current as files arrive")
    job.add_argument("stream", choices=sorted(STREAMS))
    job.add_argument("source", help="folder that receives Parquet files")
    job.add_argument("output", help="folder of the result")
    job.add_argument("checkpoint", help="folder of the job's progress and state")
    job.add_argument("--interval", default=streams.INTERVAL, help="time between batches; each writes the whole result")
    job.add_argument("--once", action="store_true", help="process the files present now, then stop")
    return cli


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    spark = build_session(app_name=f"memberlens-{args.job}", master=args.master,
                          shuffle_partitions=args.shuffle_partitions)
    if args.job == "rfm-summary":
        rfm.run_rfm_summary(spark, args.input_path, args.output_path)
    elif args.job == "rfm-summary-elapsed":
        rfm.run_rfm_summary_elapsed(spark, args.input_path, args.output_path)
    elif args.job == "standardise-members":
        members.write_standard_members(spark, args.data_dir, args.output_path, args.unmapped_path,
                                       args.dictionary_json)
    elif args.job == "standardise-extract":
        products.write_standard_extract(spark, args.data_dir, EXTRACTS[args.extract], args.output_path)
    elif args.job == "label-codes":
        members.write_label_codes(spark, args.data_dir, args.output_path)
    elif args.job == "member-profile":
        profile.write_member_profile(spark, args.data_dir, args.output_dir)
    elif args.job == "check-join-dates":
        quality.check_join_dates(spark, args.data_dir, args.quarantine_path, strict=args.strict)
    elif args.job == "source-inventory":
        quality.report_sources(spark, args.data_dir)
    elif args.job == "stream":
        started = STREAMS[args.stream](spark, args.source, args.output, args.checkpoint, available_now=args.once,
                                       interval=args.interval)
        run_to_end(started)
    return 0


if __name__ == "__main__":
    sys.exit(main())
