"""Columns that an operator doesn't use, carried along where their names can't clash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_apart(rows: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns of ``rows``, and all others as the fields of one column ``others``."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(rows.columns) if c not in used]
    return rows.select(*used, F.struct(F.lit(True).alias("row"), *others).alias("others"))


def brought_back(columns: list[str], *used: str) -> list[Column]:
    """The original ``columns`` of rows that went through :func:`set_apart`, in their old order."""
    return [F.col(c) if c in used else F.col(f"others.c{i}").alias(c) for i, c in enumerate(columns)]
