"""Session helpers: the shared work folder and sensible defaults for local runs."""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Settings every job relies on; applied by :func:`local_session` and
#: recommended for cluster sessions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "parcelwise") -> SparkSession:
    """A local session for command-line runs and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one only when unset.

    A cluster names its shared folder in ``spark.checkpoint.dir``; that setting
    always wins.  Only a local-mode session without it gets a fresh folder of
    its own, because a machine-local folder is meaningless to remote executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="parcelwise-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A path inside the shared folder of the session (the checkpoint folder's parent scope).

    Result tables of jobs that are not given an explicit output path are written
    here, so every executor and a restarted driver see the same files.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    base = base.rstrip("/")
    return "/".join([base, "parcelwise", *parts])


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder name inside :func:`shared_folder` for one run's output."""
    return shared_folder(spark, *parts, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked through Hadoop so it works on any file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def next_version(table: str) -> str:
    """A new folder for the next version of a table; names sort by time."""
    return f"{table}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def newest_version(spark: SparkSession, table: str) -> str | None:
    """The folder of a table's newest completely written version, if there is one."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(table)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return None
    versions = sorted((v.getPath().toString() for v in fs.listStatus(folder) if v.isDirectory()), reverse=True)
    return next((v for v in versions if path_exists(spark, f"{v}/_SUCCESS")), None)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the given inputs' file names, sizes and modification times.

    Run folders are keyed by it, so results of an earlier run are reused only
    when the inputs are unchanged.  Spark lists the files and reduces them to one row.
    """
    there = [p for p in sorted(paths) if path_exists(spark, p)]
    digest = hashlib.sha1(repr(sorted(set(paths) - set(there))).encode())
    if there:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(there)
        known = F.xxhash64("path", "length", "modificationTime")
        digest.update(repr(tuple(files.agg(F.count("*"), F.bit_xor(known), F.sum("length")).first())).encode())
    return digest.hexdigest()[:16]
