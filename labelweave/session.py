"""Session helpers: checkpoint location, size-checked broadcast, local sessions."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a side may have before it is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh scratch folder, because on a cluster a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
            )
        configured = tempfile.mkdtemp(prefix="labelweave-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """As :func:`checkpoint`, but by columns: better for large tables of which later steps read a part."""
    path = scratch_path(df.sparkSession, "stored")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for intermediate tables."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")


def output_root(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """``out_dir``, or a new folder under the checkpoint folder when none is given."""
    return out_dir or scratch_path(spark, name)


def write_quarantine(rejected: DataFrame, out_dir: str | None = None) -> None:
    """Keep rejected input rows as Parquet in the folder ``quarantine`` of the output."""
    root = output_root(rejected.sparkSession, out_dir, "rejected")
    rejected.write.mode("errorifexists").parquet(os.path.join(root, "quarantine"))


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    return df.count() <= max_rows


def maybe_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Broadcast ``df`` only when its rows and bytes prove it small; otherwise leave it to the planner.

    Counting runs ``df``'s plan, so use this for tables that are cheap to read
    (parsed member lists, checkpointed labels). For tables derived from a large
    aggregation, leave the choice to AQE, which broadcasts at run time from
    measured sizes.
    """
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind in ("string", "binary")]
    row_bytes = sum(texts, F.lit(8 * len(df.columns)))
    rows, size = df.agg(F.count(F.lit(1)), F.sum(row_bytes)).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df


class HadoopFiles:
    """File operations through the cluster's Hadoop file system (local, HDFS, object stores)."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def list_names(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def touch(self, path: str) -> None:
        p, fs = self._fs(path)
        fs.create(p, True).close()

    def set_modified(self, path: str, millis: int) -> None:
        """Date a file; streams read the oldest files first."""
        p, fs = self._fs(path)
        fs.setTimes(p, millis, -1)

    def delete(self, path: str) -> None:
        """Remove a folder this library wrote earlier in the same run."""
        p, fs = self._fs(path)
        fs.delete(p, True)


def bucketed_table(df: DataFrame, key: str, buckets: int, tag: str) -> tuple[DataFrame, str, str]:
    """Write ``df`` under the checkpoint folder as a table bucketed by ``key``.

    Reading it back gives a scan hash-partitioned by ``key`` into ``buckets``
    parts, so joins and aggregations on ``key`` need no shuffle. This is the
    lineage cut for iterative jobs. Returns ``(table, name, path)``.
    """
    spark = df.sparkSession
    name = f"labelweave_{tag}_{uuid.uuid4().hex}"
    path = os.path.join(checkpoint_root(spark), name)
    df.write.bucketBy(buckets, key).mode("errorifexists").option("path", path).saveAsTable(name)
    return spark.table(name), name, path


def drop_bucketed_table(spark: SparkSession, name: str, path: str) -> None:
    """Forget a table written by :func:`bucketed_table` in this run and delete its files."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    HadoopFiles(spark).delete(path)


def local_session(app: str = "labelweave", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
