"""Session helpers: time zone, shared work folders and publishing.

Jobs that write (layered tables, upserts, stream sinks) need a folder that
every executor and the Spark driver can reach.  On a cluster that is the
folder named by ``spark.checkpoint.dir``; it is read from the session and
never replaced.  Only a local session without one gets a fresh folder under
the system temp directory, so tests and laptops work without set-up.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so dates and hours are UTC ones."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output and lineage cuts.

    Uses ``spark.checkpoint.dir`` when the session names one.  A local
    session without it gets a new temporary folder, which is then also set
    as the checkpoint folder; any other session must be configured.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by the cluster; "
            "a machine-local folder cannot hold job output"
        )
    root = tempfile.mkdtemp(prefix="tablesmith-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared root for one job run.

    Spark's writers create it, on whichever file system the path names.
    """
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the shared root and read it back.

    Cuts the lineage like a checkpoint, but keeps columns prunable, gives the
    optimiser a measured size and survives lost executors.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def numbered_folders(spark: SparkSession, root: str, kind: str) -> dict[int, str]:
    """The folders ``<kind>=<number>`` directly under ``root``, by number."""
    if not path_exists(spark, root):
        return {}
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    entries = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [entry.getPath().getName() for entry in entries]
    return {int(n.partition("=")[2]): f"{root}/{n}" for n in names if n.startswith(f"{kind}=")}


def count_data_files(spark: SparkSession, path: str, suffix: str = "") -> int:
    """Number of data files under a folder, recursively, skipping markers."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(hpath, True)
    n = 0
    while it.hasNext():
        name = it.next().getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if name.endswith(suffix):
            n += 1
    return n


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder.

    A reliable checkpoint survives the loss of executors, unlike a local one.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Redistribute rows when a scan yields fewer partitions than there are cores.

    For CPU-heavy per-row work (tokenising long texts) on a few large files;
    a table that already has enough partitions is returned unchanged, so
    this costs nothing on a big input.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df._jdf.rdd().getNumPartitions() < cores:
        return df.repartition(cores)
    return df
