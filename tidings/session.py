"""Session helpers: a tuned SparkSession for local runs and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.driver.memory": "16g",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tidings",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs assume.

    The jobs themselves only require ``spark.sql.session.timeZone=UTC`` for day and
    hour boundaries; everything else is a performance default.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, saved state and streaming progress.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a local
    session without that setting gets a fresh folder of its own (under the system
    temporary folder), which is then registered as the checkpoint folder so that
    ``DataFrame.checkpoint()`` and every later call agree on it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tidings jobs on a cluster")
    path = tempfile.mkdtemp(prefix="tidings-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work folder for one run's outputs."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, uri: str) -> bool:
    """Whether a path exists, through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(uri)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def write_text(spark: SparkSession, uri: str, text: str) -> None:
    """Write a small marker file through Hadoop's file system (creating parents)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(uri)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, uri: str) -> str | None:
    """Read a small marker file, or None when it does not exist."""
    if not exists(spark, uri):
        return None
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(uri)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def remove_own(spark: SparkSession, uri: str) -> None:
    """Remove a folder that the caller has written in this same run."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def list_dirs(spark: SparkSession, uri: str) -> list[str]:
    """Names of the sub-folders of a folder (empty when it does not exist)."""
    if not exists(spark, uri):
        return []
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(uri)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def write_table(df: DataFrame, path: str) -> None:
    """Write a new Parquet table of the library's own, compressed more tightly than Spark does by default."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def materialize(df: DataFrame, name: str = "stage", key: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and continue from it.

    Used between the stages of long jobs: later stages plan against a small leaf
    instead of the whole lineage, read the stage once instead of recomputing it
    for every consumer, prune its columns and see its real size, and survive lost
    executors because the table sits on shared storage. (``Dataset.checkpoint``
    would compute the stage twice, once to count and once to save it.)

    With a ``key`` (a fingerprint of the inputs and parameters the stage depends
    on) the table is stored under that key, and a later job in any session that
    asks for the same stage with the same key reads the finished table instead
    of recomputing it. A table counts as finished once its ``_SUCCESS`` marker exists.
    """
    spark = df.sparkSession
    if key is None:
        path = fresh_dir(spark, f"stages/{name}")
        write_table(df, path)
        return spark.read.parquet(path)
    path = f"{work_dir(spark)}/stages/{key}/{name}"
    if exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path)
    if exists(spark, path):
        path = fresh_dir(spark, f"stages/{key}/{name}")
    try:
        write_table(df, path)
    except Exception:
        # Another job wrote the same stage at the same time: use its table if it
        # finished, else keep a copy of our own.
        if not exists(spark, f"{path}/_SUCCESS"):
            path = fresh_dir(spark, f"stages/{key}/{name}")
            write_table(df, path)
    return spark.read.parquet(path)


def run_key(spark: SparkSession, paths: list[str]) -> str:
    """Key for stage tables shared by jobs of this Spark application over ``paths``."""
    app = spark.sparkContext.applicationId.replace("/", "_")
    return f"{app}-{fingerprint(spark, paths)}"


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of the files under ``paths``: names, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        jpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = jpath.getFileSystem(conf)
        it = fs.listFiles(jpath, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode("utf-8")).hexdigest()[:16]
