"""Plain-text dump files as landed lines.

Reads text files (one line per record, as Hadoop's line reader splits
them) into the ``file, line_no, line`` shape the ingest takes. A line's
number is its position in its file, found without reading a file in one
task: each file split knows its byte offset (``_metadata.file_block_start``),
rows keep their order inside a split, so numbering is a row number inside
each split plus the line count of the file's earlier splits. The per-split
table has one row per split (file size / split size), so its per-file
window stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_dumps(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``file, line_no, line`` for every line of the given text files."""
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"))
    in_split = Window.partitionBy("file", "block").orderBy("id")
    local = raw.withColumn("rn", F.row_number().over(in_split))
    sizes = raw.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select("file", "block", F.coalesce(F.sum("n").over(
        Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("before"))
    return (local.join(offsets, ["file", "block"])
            .select("file", (F.col("before") + F.col("rn") - 1).cast("bigint").alias("line_no"),
                    "line"))
