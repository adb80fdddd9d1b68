"""Session settings and per-run working folders.

Jobs write their checkpoints and any intermediate tables under the shared
folder the cluster names in ``spark.checkpoint.dir``; on a cluster that must
be a distributed file system visible to every executor.  Only when the
setting is missing in a local session is a private folder made.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Settings the jobs are tuned for; callers may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Writing a layer costs time per file, not per byte: a small batch is still spread over the cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = "local[*]", app: str = "vialake", **conf: str) -> SparkSession:
    """A session with the recommended settings plus ``conf``; without ``master`` on the cluster it was submitted to."""
    builder = SparkSession.builder.appName(app)
    builder = builder.master(master) if master else builder
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Hold session settings; those from before are restored at the end."""
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LOCAL_FILES = "fs.file.impl"
_LEAST_PARTITION = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Session settings for reading and writing folders of many small files; restored at the end.

    A stream writes by the settings that it was started under, but lists its input
    by those of the moment, so bounded runs hold them until they end.  Folders are
    listed by a few tasks for each core instead of one for each folder.  Small batches
    are written by all cores, as writing costs time per file.  On local disks
    no checksum file is written beside each file, as Hadoop runs a shell command
    for every file that it makes; Parquet's pages carry checksums of their own.
    A file system that the session names itself stays.
    """
    tasks = min(int(spark.conf.get(_LISTING_TASKS)), 4 * spark.sparkContext.defaultParallelism)
    conf = {_LISTING_TASKS: str(tasks), _LEAST_PARTITION: RECOMMENDED_CONF[_LEAST_PARTITION]}
    if not any(spark.conf.get(k, None) for k in (_LOCAL_FILES, f"spark.hadoop.{_LOCAL_FILES}")):
        conf |= {_LOCAL_FILES: "org.apache.hadoop.fs.RawLocalFileSystem", f"{_LOCAL_FILES}.disable.cache": "true"}
    with settings(spark, conf):
        yield


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is missing."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vialake-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/vialake/{job}/{uuid.uuid4().hex}"
