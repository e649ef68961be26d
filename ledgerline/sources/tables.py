"""Reading the raw extract tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import configure


#: Bytes of a stored table for each part into which shuffled rows are dealt.
_PART_BYTES = 4 << 20


def size_shuffles(spark: SparkSession, path: str) -> None:
    """Deal shuffled rows into more parts the larger the table at ``path`` is, so that the
    rows one task holds don't grow with the table. Spark joins parts that turn out small."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = files.getContentSummary(file).getLength() // _PART_BYTES
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if parts > int(spark.conf.get(name, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(name, str(parts))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).orders``.

    Each attribute is a plain Parquet scan, so filters and column choices
    made later reach the reader (pushed filters, pruned columns).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name)
            size_shuffles(self.spark, f"{self.folder}/{name}.parquet")
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def given(self, name: str) -> DataFrame | None:
        """Table ``name`` if it was put in with :meth:`with_table` or read before."""
        return self._frames.get(name)

    def with_table(self, name: str, frame: DataFrame) -> "Tables":
        """A copy whose table ``name`` is replaced by ``frame``."""
        other = Tables.__new__(Tables)
        other.spark = self.spark
        other.folder = self.folder
        other._frames = dict(self._frames)
        other._frames[name] = frame
        return other
