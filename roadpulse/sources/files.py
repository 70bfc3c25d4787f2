"""File and database sinks and sources: headed CSV at the boundary with
other tools, appends to warehouse tables, and JDBC for an outside database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed UTF-8 CSV with an explicit schema (no inference pass).
    Timestamps are read as wall-clock time; text keeps its edge spaces."""
    return (spark.read.schema(schema)
            .option("header", True).option("escape", '"').option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(path))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write headed UTF-8 CSV (one folder of part files), keeping edge spaces."""
    (df.write.mode(mode).option("header", True).option("escape", '"').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a parquet warehouse table (one job-level commit)."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def union_batches(*frames: DataFrame) -> DataFrame:
    """Concatenate batches of the same columns, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
