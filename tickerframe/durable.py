"""Tables of jobs that can be stopped at any moment and run again.

Spark shows the files of a write only once it finishes, but a stop can leave a folder without any,
or with some of them. So a job reads a folder back only as a log, whose every row is true by itself, or
under a mark that was set after the write. A mark is one file, which is there or not.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows at ``path`` that finished writes left; none if there is no such folder yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def set_mark(spark: SparkSession, path: str, value: int = 1) -> None:
    """Set the mark at ``path``, in place of an earlier one."""
    spark.range(value, value + 1).coalesce(1).write.mode("overwrite").parquet(path)


def mark_of(spark: SparkSession, path: str) -> int | None:
    """The value of the mark at ``path``, or None if none is set."""
    row = read_log(spark, path, "id bigint").first()
    return row and row["id"]


def overwrite_partitions(df: DataFrame, path: str, *by: str) -> None:
    """Replace exactly the ``by`` partitions present in ``df``; others stay as they are."""
    (
        df.repartition(*by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, *by: str) -> None:
    """Like ``overwrite_partitions``, for rows that can't be computed again once the old ones are gone.

    The new rows are complete beside the table before any partition goes, so ``finish_replacing`` can end what a stop cut short.
    """
    df.write.mode("overwrite").parquet(f"{path}-next")
    set_mark(df.sparkSession, f"{path}-ready")
    finish_replacing(df.sparkSession, path, df.schema, *by)


def finish_replacing(spark: SparkSession, path: str, schema, *by: str) -> None:
    """End a replacement whose new rows are complete; without one, do nothing. Call it before reading the table."""
    if mark_of(spark, f"{path}-ready"):
        overwrite_partitions(spark.read.schema(schema).parquet(f"{path}-next"), path, *by)
        set_mark(spark, f"{path}-ready", 0)
