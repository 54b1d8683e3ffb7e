"""Pairwise work within groups of any size, in tasks of bounded size.

Every asking row of a group must meet every row of it. A group of at most ``most``
rows is one tile. A larger one is cut into parts of about ``most`` asking rows and of
about ``most`` rows; each pair of parts is a tile, so every pair of rows meets once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_tiles(rows: DataFrame, group: list[str], id_col: str, asks: Column, most: int) -> DataFrame:
    """``rows`` with ``tile``, and whether each row is there to be compared (``asks``), to
    compare with (``held``), or both.

    Without ``group`` columns all rows are one group. Columns named ``tile``, ``asks``
    and ``held`` must not exist yet.
    """
    rows = rows.withColumn("_asks", asks)
    sizes = [F.count_if("_asks").alias("_a"), F.count("*").alias("_n")]
    if group:
        # Only groups above the limit, so at most rows / most of them.
        rows = rows.join(rows.groupBy(*group).agg(*sizes).where(F.col("_n") > most), group, "left")
    else:
        rows = rows.withColumns({n: F.lit(v) for n, v in rows.agg(*sizes).first().asDict().items()})

    def parts(size: str) -> Column:
        return F.greatest(F.ceil(F.col(size) / most), F.lit(1))

    def place(salt: int, count: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), id_col), count)

    rows = rows.withColumns({"_rows": parts("_a"), "_columns": parts("_n")}).withColumns(
        {"_row": place(0, "_rows"), "_column": place(1, "_columns")})
    own_row = F.transform(F.sequence(F.lit(0), F.col("_columns") - 1),
                          lambda c: F.col("_row") * F.col("_columns") + c)
    own_column = F.transform(F.sequence(F.lit(0), F.col("_rows") - 1),
                             lambda r: r * F.col("_columns") + F.col("_column"))
    tiles = F.when(F.col("_asks"), F.array_union(own_row, own_column)).otherwise(own_column)
    return rows.withColumn("tile", F.explode(tiles)).withColumns({
        "asks": F.col("_asks") & (F.floor(F.col("tile") / F.col("_columns")) == F.col("_row")),
        "held": F.col("tile") % F.col("_columns") == F.col("_column"),
    }).drop("_asks", "_a", "_n", "_rows", "_columns", "_row", "_column")
