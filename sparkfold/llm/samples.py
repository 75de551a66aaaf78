"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Fold of a document, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def bounded_sample(rows: DataFrame, label: str, per_label: int, even: bool = False, id_col: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, or all where there are fewer.

    With ``even``, no value gets more rows than the rarest has.
    A row is taken by a hash of its id, so the same rows come back each time
    and the sample's size doesn't grow with the table.  Rows with a null id or
    label are left out.  The labels' values must be few: one count for each
    goes to the driver.
    """
    rows = rows.where(F.col(id_col).isNotNull() & F.col(label).isNotNull())
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1_000_000))
    keep = F.lit(False)
    sizes = rows.groupBy(label).count().collect()
    if even and sizes:
        per_label = min(per_label, min(n for _, n in sizes))
    for value, n in sizes:
        keep = keep | ((F.col(label) == F.lit(value)) & (draw < F.lit(int(1_000_000 * min(1, per_label / n)))))
    return rows.where(keep)
