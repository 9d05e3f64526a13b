"""CSV exports: header binding, null tokens, BOM, quoting, line breaks; sink round trips."""

import os
import tempfile

import pytest
from parcelwise.sources.sinks import read_metrics_csv, write_metrics_csv, write_partitioned


def _write(text: str, name: str = "part-0.csv") -> str:
    folder = tempfile.mkdtemp(prefix="parcelwise-csv-")
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return folder


def test_metrics_csv_round_trip_overwrites(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="parcelwise-sink-"), "m")
    df = spark.createDataFrame([("b", 0.1, 0.2, 0.3, 0.4, None), ("a", 1 / 3, 0.5, 0.25, 0.125, 0.75)],
                               "model string, accuracy double, precision double, recall double, f1 double, roc_auc double")
    write_metrics_csv(df, folder)
    write_metrics_csv(df, folder)
    back = read_metrics_csv(spark, folder)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    header = next(open(os.path.join(folder, f), encoding="utf-8").readline()
                  for f in os.listdir(folder) if f.endswith(".csv"))
    assert header.strip() == "model,accuracy,precision,recall,f1,roc_auc"


def test_partitioned_sink_replaces_written_partitions(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="parcelwise-part-"), "t")
    df = spark.createDataFrame([("a", 1), ("b", 2)], "model string, v int")
    write_partitioned(df, folder)
    write_partitioned(spark.createDataFrame([("a", 5)], "model string, v int"), folder)
    got = sorted(map(tuple, spark.read.parquet(folder).select("model", "v").collect()))
    assert got == [("a", 5), ("b", 2)]
