"""Session settings and shared folders used by the jobs that write tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. AQE coalesces small shuffle partitions,
# splits skewed join partitions (one user holds a tenth of all ratings) and
# turns a sort-merge join into a broadcast join only after measuring the
# smaller side at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply RECOMMENDED_CONF to a running session (runtime SQL settings only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Reads the session's checkpoint directory (``spark.checkpoint.dir`` or one
    set with ``setCheckpointDir``). In local mode, when none is set, a fresh
    folder is created and registered as the checkpoint directory; on a cluster
    an unset directory is an error, since a machine-local folder would not be
    visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir() or current
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store) before running jobs that write tables"
        )
    folder = tempfile.mkdtemp(prefix="shelfwise-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str, state_dir: str | None) -> str:
    """The folder a job keeps its state in: the given one, so that a later call
    goes on from there, or a fresh one."""
    return state_dir.rstrip("/") if state_dir else new_run_dir(spark, job)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small new file (a commit marker); an existing one is an error."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    out = fs.create(hpath, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return sorted(status.getPath().getName() for status in hpath.getFileSystem(conf).listStatus(hpath))


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return it read back.

    Used for fitted models: the lineage (tokenising the whole training
    corpus) is cut after one computation, every later use reads the stored
    rows, and the files survive the loss of any executor. A fresh folder is
    taken for every call.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tables/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
