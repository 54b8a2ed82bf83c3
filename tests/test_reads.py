"""Each query computes its inputs once: records read from files, from Spark's event log.

A query that attaches a whole-table statistic, or reads one intermediate in
several branches, can silently recompute its whole input.  This runs a few
queries in a separate Spark process with the event log on and checks how
many records their tasks read from files.
"""

from __future__ import annotations

import glob
import itertools
import json
import os
import subprocess
import sys

import pyarrow.parquet as pq

SCRIPT = """
import sys
from pyspark.sql import SparkSession
work, data_dir, events = sys.argv[1:4]
spark = (SparkSession.builder.master("local[4]").appName("reads")
         .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", work)
         .config("spark.eventLog.enabled", "true").config("spark.eventLog.compress", "false")
         .config("spark.eventLog.dir", "file://" + events).getOrCreate())
from memberlens.plans import members, rfm
queries = {"age_box": members.age_box, "age_histogram": members.age_histogram,
           "household_sizes": members.household_sizes, "cohort_year": members.cohort_year,
           "rfm_summary": rfm.rfm_summary, "rfm_monetary_box": rfm.rfm_monetary_box,
           "encode_labels": members.encode_labels, "correlation_matrix": members.correlation_matrix}
for name, query in queries.items():
    spark.sparkContext.setJobGroup(name, name)
    query(spark, data_dir).write.format("noop").mode("overwrite").save()
spark.stop()
"""


def records_read(events: str) -> dict[str, int]:
    stage_group, read = {}, {}
    files = [f for f in glob.glob(f"{events}/**/*", recursive=True) if os.path.isfile(f)]
    for line in itertools.chain.from_iterable(open(f, encoding="utf-8") for f in files):
        event = json.loads(line)
        kind = event.get("Event")
        if kind == "SparkListenerJobStart":
            group = event.get("Properties", {}).get("spark.jobGroup.id")
            for stage in event["Stage IDs"]:
                stage_group[stage] = group
        elif kind == "SparkListenerTaskEnd":
            group = stage_group.get(event["Stage ID"])
            metrics = event.get("Task Metrics") or {}
            read[group] = read.get(group, 0) + (metrics.get("Input Metrics") or {}).get("Records Read", 0)
    return read


def test_queries_read_each_input_once(sf001, tmp_path):
    events = tmp_path / "events"
    events.mkdir()
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([repo, os.environ.get("PYTHONPATH", "")]))
    subprocess.run([sys.executable, "-c", SCRIPT, str(tmp_path / "work"), sf001, str(events)],
                   check=True, env=env, timeout=600, capture_output=True)
    read = records_read(str(events))
    rows = {name: pq.ParquetFile(f"{sf001}/{name}.parquet").metadata.num_rows
            for name in ("member_extract", "translations", "cd_purchases")}
    # The dictionary is read once for the names and once for each recoded column.
    for query in ("age_box", "age_histogram", "household_sizes", "cohort_year"):
        members = read[query] // rows["member_extract"]
        assert members == 1, (query, read[query])
    # The analysis date is a second, one-column scan of the log.
    assert read["rfm_summary"] == 2 * rows["cd_purchases"]
    assert read["rfm_monetary_box"] == rows["cd_purchases"]
    # The correlations read the extract once and then small counts of it.
    assert read["correlation_matrix"] < 4 * rows["member_extract"]
    # One pass over the category columns fits the codes, one over all columns applies them.
    assert read["encode_labels"] // rows["member_extract"] == 2
