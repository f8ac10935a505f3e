"""Session helpers: recommended runtime settings and the checkpoint folder used to cut long lineages."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import DataFrame, SparkSession


# Runtime settings the jobs are planned around on large inputs: adaptive execution re-plans joins
# from measured sizes, splits skewed join partitions (a customer or product holding a large share
# of rows) and coalesces small shuffle partitions; scans and shuffles aim at ~256 MB partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_recommended_conf(spark: SparkSession) -> dict:
    """Set each recommended runtime setting the session leaves unset; return what was set.

    Settings given explicitly (cluster defaults, ``--conf``, earlier ``conf.set``) are kept.
    """
    given = spark.conf.getAll
    applied = {k: v for k, v in RECOMMENDED_CONF.items() if k not in given}
    for key, value in applied.items():
        spark.conf.set(key, value)
    return applied


# Bytes of rows that Spark hands to a Python worker at once. Texts come in thousands of rows
# otherwise, held at the same time by the executor and by each of its workers.
BATCH_BYTES = 4_000_000


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, whose session hands rows to Python in batches of at most about ``BATCH_BYTES`` unless it has a limit set."""
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if key not in conf.getAll:
        conf.set(key, str(BATCH_BYTES))
    return df


def run_concurrently(tasks: dict) -> dict:
    """Run each callable of ``tasks`` in its own thread and return {name: result}.

    Spark jobs submitted from several threads run side by side, so small
    jobs (a catalogue table, a second model target) fill the cluster while a
    large one runs.  The first error is raised after every thread has ended.
    """
    from pyspark import InheritableThread

    results: dict = {}
    errors: list = []

    def work(name, fn):
        try:
            results[name] = fn()
        except Exception as exc:  # raised below, after all threads end
            errors.append(exc)

    threads = [InheritableThread(target=work, args=(n, f)) for n, f in tasks.items()]
    for th in threads:
        th.start()
    for th in threads:
        th.join()
    if errors:
        raise errors[0]
    return {n: results[n] for n in tasks}


# Rows of the largest frame that a task of :func:`deal` gets.
DEALT_ROWS = 500_000


def deal(key: str, *frames: DataFrame) -> list[DataFrame]:
    """The frames dealt by ``key`` into the same partitions, to be joined and grouped by it without another shuffle.

    The number of partitions grows with the largest frame, so that a task's
    memory does not.  Frames that one task can hold are left as they are.
    """
    rows = max(f.count() for f in frames)
    if rows <= DEALT_ROWS:
        return list(frames)
    # with fewer partitions than a shuffle has, Spark would deal the rows again for the join
    parts = max(int(frames[0].sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / DEALT_ROWS))
    return [f.repartition(parts, key) for f in frames]


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only where none is set.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``; a machine-local fallback is used only when Spark
    runs in local mode and nothing is configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopcast-checkpoint-"))
    return sc.getCheckpointDir()


def materialize(df, label: str = "stage"):
    """Write ``df`` as a Parquet table under the session's checkpoint folder and read it back.

    Used where later steps must see exactly the same rows (distributed ranks)
    and to cut long lineages, so a lost executor does not recompute the whole
    plan.  The folder is the shared one named by ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the session's (shared) checkpoint folder for job outputs."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
