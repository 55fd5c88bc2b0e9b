"""Session settings the jobs rely on.

All shop times are UTC: days, months and date keys are cut in UTC whatever the cluster's
default zone is, so every job calls :func:`use_utc` before building its plan.

Jobs that must cut lineage or keep intermediate tables (iterative graph labelling, staged
warehouse builds, streaming checkpoints) write under the shared folder named by the
cluster setting ``spark.checkpoint.dir``. :func:`shared_dir` reads it from the session; only
a local-mode session without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Cut days in UTC, as every shop time is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session configuration (``spark.checkpoint.dir``) or from the context's
    checkpoint directory. When neither is set and Spark runs in local mode (one machine,
    as in tests), a new folder under the system temporary directory is set for the
    session. On a cluster an unset folder raises, because a job that persists intermediate
    state must not silently use a folder only one machine can see.
    """
    value = spark.conf.get(CHECKPOINT_SETTING, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_SETTING} is not set; point it at a folder every executor can reach"
            )
        value = tempfile.mkdtemp(prefix="shopwright-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


_OWN_FOLDERS: set[str] = set()


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run of one job."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    _OWN_FOLDERS.add(path)
    return path


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`shared_dir` has named in this process; any other path is refused."""
    if path not in _OWN_FOLDERS:
        raise ValueError(f"{path} isn't a folder of this run")
    _OWN_FOLDERS.remove(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table, and read it back so that later steps start from there.

    Spark keeps the shuffle files of finished steps until the driver collects its garbage, which a driver with
    little to do puts off for long. Doing so here frees the executors' disks before the next step fills them.
    """
    spark = rows.sparkSession
    rows.write.parquet(path)
    del rows
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return spark.read.parquet(path)


#: Jobs that :func:`side_by_side` has Spark work on at a time.
JOBS_AT_ONCE = 6


def side_by_side(spark: SparkSession, job: Callable[[str], None], names: Iterable[str]) -> None:
    """Run a job for each name, several at a time: one that reads or writes few files can't keep all executors busy by itself.

    If some fail, the others still end, and the first failure is raised.
    """
    with ThreadPoolExecutor(JOBS_AT_ONCE) as threads:
        for ended in [threads.submit(inheritable_thread_target(spark)(job), name) for name in names]:
            ended.result()


def build_session(
    master: str | None = None,
    app_name: str = "shopwright",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs expect: UTC, adaptive execution, no web UI.

    Scan splits and post-shuffle partitions aim at about 256 MB each, and a shuffle
    partition above 512 MB (and well above the median) counts as skewed and is split in
    joins. ``shuffle_partitions`` sets the initial shuffle width; adaptive execution
    coalesces it to the data actually produced.

    ``checkpoint_dir`` is applied only when the cluster does not already name one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get(CHECKPOINT_SETTING, None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def ship_by_value(module) -> None:
    """Send a module's functions to the Python workers by value.

    Functions run by ``mapInArrow`` are pickled by reference to their module; registering
    the module lets executors run them without the package being installed there.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (any Hadoop-compatible store)."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text to a file on any Hadoop-compatible store, replacing the last one."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(jvm_path, True)
    out.writeUTF(text)
    out.close()


def read_note(spark: SparkSession, path: str) -> str:
    """The text that :func:`write_note` has written to ``path``."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    source = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(jvm_path)
    text = source.readUTF()
    source.close()
    return text
