"""Session helpers: the settings jobs rely on and the shared work folder."""

from __future__ import annotations

from memberlens.session import DEFAULT_CONF, build_session, materialise, scratch_path, work_dir


def test_build_session_applies_the_job_settings(spark):
    session = build_session(shuffle_partitions=8)
    for key, value in DEFAULT_CONF.items():
        assert session.conf.get(key) == value
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"


def test_work_folder_is_the_session_checkpoint_folder(spark):
    folder = work_dir(spark)
    assert folder == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None
    first, second = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert first != second and first.startswith(folder)


def test_materialise_reads_back_what_it_wrote(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "n int, s string")
    copy = materialise(df, "roundtrip")
    assert sorted(map(tuple, copy.collect())) == [(1, "a"), (2, None)]
    assert "FileScan parquet" in copy._jdf.queryExecution().executedPlan().toString()
