"""The dump-file manifest, collapsed to one current registration per path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalize_corpus(c: Column) -> Column:
    """Trim spaces and lower-case; empty or null becomes null."""
    t = F.lower(F.trim(c))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def current_registrations(files: DataFrame) -> DataFrame:
    """``path, file_id, corpus, registered_at, registrations``.

    The current registration of a path is its latest ``registered_at``,
    ties to the larger ``file_id``. A max over a struct picks it in one
    aggregation with map-side pre-aggregation, so a path registered many
    times is no hot spot.
    """
    latest = F.max(F.struct("registered_at", "file_id", "corpus"))
    return (files.groupBy("path")
            .agg(latest.alias("cur"), F.count(F.lit(1)).alias("registrations"))
            .select("path", F.col("cur.file_id").alias("file_id"),
                    normalize_corpus(F.col("cur.corpus")).alias("corpus"),
                    F.col("cur.registered_at").alias("registered_at"),
                    F.col("registrations").cast("bigint").alias("registrations")))


def file_registry(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Current registrations plus ``has_lines``: whether the path landed."""
    landed = lines.select(F.col("file").alias("path")).distinct().withColumn("has_lines", F.lit(True))
    return (current_registrations(files).join(landed, "path", "left")
            .select("path", "file_id", "corpus", "registered_at", "registrations",
                    F.coalesce("has_lines", F.lit(False)).alias("has_lines")))


def file_corpus(files: DataFrame) -> DataFrame:
    """``file, corpus``: each registered file's current, normalised corpus."""
    return current_registrations(files).select(F.col("path").alias("file"), "corpus")
