"""Fingerprints of input files."""

import os
import tempfile

from parcelwise.session import input_fingerprint


def test_fingerprint_follows_the_files(spark):
    folder = tempfile.mkdtemp(prefix="parcelwise-inputs-")
    table, missing = os.path.join(folder, "table"), os.path.join(folder, "missing")
    spark.range(10).repartition(3).write.parquet(table)
    first = input_fingerprint(spark, [table, missing])
    assert input_fingerprint(spark, [missing, table]) == first
    spark.range(1).write.mode("append").parquet(table)
    assert input_fingerprint(spark, [table, missing]) != first
