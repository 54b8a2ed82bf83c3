"""Queries and batch jobs over the club's extracts and the shop's purchase logs.

Every query is a function ``(spark, data_dir) -> DataFrame`` that reads
the tables it needs from ``data_dir`` and returns a lazy result; batch jobs
(``run_*`` and ``write_*``) take input and output paths and write Parquet.
"""
