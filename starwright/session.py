"""Session helpers: staged tables in the cluster's shared checkpoint folder, and shuffles that fit the data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows of the largest table per task that reads or shuffles it. Spark merges shuffle partitions that turn out small.
ROWS_PER_PARTITION = 500_000
#: Shuffled bytes up to which it merges them. Order lines take 13 bytes or more there, so Spark's own 64 MiB hold millions.
MERGED_BYTES = 8 << 20
_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MERGED_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_READ_PARTITIONS = "spark.sql.files.minPartitionNum"


def size_shuffles(spark: SparkSession, rows: int) -> None:
    """Lets reads and shuffles in this session have enough partitions for a table of ``rows`` rows.

    So the rows that one task sorts or groups, before a shuffle or after it, don't grow with
    the table. Adaptive execution merges small shuffle partitions afterwards, up to
    ``MERGED_BYTES`` unless the session names a size. The numbers are only ever raised.
    """
    for name, default in ((_FIRST_PARTITIONS, spark.conf.get("spark.sql.shuffle.partitions")),
                          (_READ_PARTITIONS, spark.sparkContext.defaultParallelism)):
        if rows > int(spark.conf.get(name, None) or default) * ROWS_PER_PARTITION:
            spark.conf.set(name, str(-(-rows // ROWS_PER_PARTITION)))
    if spark.conf.get(_MERGED_BYTES, None) is None:
        spark.conf.set(_MERGED_BYTES, str(MERGED_BYTES))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (``spark.checkpoint.dir``).

    Raises on a cluster when the session names none: lineage is cut only in a
    folder every executor can read. A local session without one gets its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        # A local session runs on one machine, so a folder of its own is shared by every task.
        conf = tempfile.mkdtemp(prefix="starwright-checkpoints-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the shared checkpoint folder, for tables a job stores."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


class Folder:
    """A fresh folder under the shared checkpoint folder, for files of one run.

    It goes when ``remove`` is called, at the latest when the application's JVM ends.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self.path = scratch_path(spark, label)
        fs, path = self._location()
        fs.deleteOnExit(path)

    def _location(self):
        jvm_path = self._spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm_path.getFileSystem(self._spark._jsparkSession.sessionState().newHadoopConf()), jvm_path

    def remove(self) -> None:
        """Deletes the folder; call it once nothing reads its files any more."""
        fs, path = self._location()
        fs.delete(path, True)


class Staged(Folder):
    """A DataFrame written once as Parquet under the shared checkpoint folder and read back as ``df``.

    Cuts lineage like a checkpoint, but later reads fetch only the columns they use.
    """

    def __init__(self, df: DataFrame, label: str) -> None:
        super().__init__(df.sparkSession, label)
        df.write.parquet(self.path)
        self.df = self._spark.read.schema(df.schema).parquet(self.path)
