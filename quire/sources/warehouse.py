"""Named output tables: the books table, report tables and chart tables.

A table is a folder named after it under the session's output root
(``quire.output.dir``, else the warehouse folder). Every write goes to a new
``run=<time>-<id>`` folder inside, and Spark's ``_SUCCESS`` file completes it. The
newest complete run is the table's current content. Earlier runs are left alone,
so jobs that read or write the same table at the same time never disturb each
other; whoever runs the jobs removes old runs when nothing reads them any more.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from quire.session import table_location

# Text as it is: quotes doubled, line breaks and outer spaces kept, ``\N`` for null.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "quoteAll": "true",
               "nullValue": r"\N", "emptyValue": "", "multiLine": "true", "lineSep": "\n",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
JSON_OPTIONS = {"ignoreNullFields": "false"}
OPTIONS = {"csv": CSV_OPTIONS, "json": JSON_OPTIONS, "parquet": {}}


def new_run(spark: SparkSession, name: str) -> str:
    """A folder for the next content of ``name`` that no other job writes to."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{table_location(spark, name)}/run={now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def latest_run(spark: SparkSession, name: str, within: str = "") -> str | None:
    """The newest complete run of ``name``, or None.

    A run of several tables is complete once its last one, ``within``, is.
    """
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        f"{table_location(spark, name)}/run=*{within and '/' + within}/_SUCCESS")
    files = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [f.getPath().getParent() for f in files.globStatus(marker) or []]
    return max((str(f.getParent() if within else f) for f in folders), default=None)


def write_table(df: DataFrame, name: str, sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the new content of table ``name`` and return it read back.

    ``sort_within`` orders rows inside each written file, which keeps
    Parquet min/max statistics tight on the key so lookups by key skip
    row groups. Later work starts at the written files, so it survives the loss
    of executors without computing ``df`` again.
    """
    target = new_run(df.sparkSession, name)
    (df.sortWithinPartitions(*sort_within) if sort_within else df).write.parquet(target)
    return df.sparkSession.read.parquet(target).select(*df.columns)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """The current content of table ``name``."""
    run = latest_run(spark, name)
    if run is None:
        raise FileNotFoundError(f"no complete table {name} under {table_location(spark, name)}")
    return spark.read.parquet(run)


def export_table(df: DataFrame, fmt: str, path: str) -> DataFrame:
    """Write ``df`` as ``csv`` or ``json`` at ``path`` and return it read back, value for value."""
    df.write.format(fmt).options(**OPTIONS[fmt]).save(path)
    return read_export(df.sparkSession, df.schema, fmt, path)


def read_export(spark: SparkSession, schema, fmt: str, path: str) -> DataFrame:
    """An exported table with the column types of ``schema``."""
    return spark.read.schema(schema).format(fmt).options(**OPTIONS[fmt]).load(path)
