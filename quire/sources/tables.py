"""Readers for the landed input tables, each with a fixed schema.

A fixed schema keeps a scan from depending on whatever the first file
happens to hold, and lets Spark prune columns and push filters into the
Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DUMP_LINES_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

DUMP_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("corpus", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])

GENRE_KEYWORDS_SCHEMA = T.StructType([
    T.StructField("genre", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("keyword", T.StringType()),
])

DOCUMENTS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed dump lines: file, line_no, line, landed_at."""
    return spark.read.schema(DUMP_LINES_SCHEMA).parquet(table_path(tables_dir, "dump_lines"))


def read_dump_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of registered dump files."""
    return spark.read.schema(DUMP_FILES_SCHEMA).parquet(table_path(tables_dir, "dump_files"))


def read_genre_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The genre lexicon: genre, priority, keyword."""
    return spark.read.schema(GENRE_KEYWORDS_SCHEMA).parquet(
        table_path(tables_dir, "genre_keywords"))


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared prose documents, each usable as a stand-in book."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(table_path(tables_dir, "documents"))
