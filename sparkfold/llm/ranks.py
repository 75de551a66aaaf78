"""Gapless ranks within groups that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Pieces that a ranking is cut into, so that no task ranks a whole source.
SPREAD = 4096


def ranked(rows: DataFrame, group: list[str], piece: Column, order: list[str], name: str) -> DataFrame:
    """Add ``name``, the position from 0 within ``group``, and ``<name>_of``, the group's size.

    ``piece`` (0 to SPREAD - 1) must rise with ``order``.  Rows are counted per
    piece, the counts are summed up over the pieces, and only the rows of one
    piece are sorted together.
    """
    rows = rows.withColumn("_piece", piece)
    counts = rows.groupBy(*group, "_piece").agg(F.count("*").alias("_n"))
    upto = Window.partitionBy(*group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*group, "_piece", F.coalesce(F.sum("_n").over(upto), F.lit(0)).alias("_before"),
                           F.sum("_n").over(Window.partitionBy(*group)).alias(f"{name}_of"))
    within = Window.partitionBy(*group, "_piece").orderBy(*order)
    return (rows.join(counts, [*group, "_piece"])
            .withColumn(name, F.col("_before") + F.row_number().over(within) - 1)
            .drop("_piece", "_before"))


def hash_piece(draw: Column) -> Column:
    """Piece of a 64-bit hash: its upper bits, which rise with it."""
    return F.shiftright(draw, 52) + F.lit(SPREAD // 2)
