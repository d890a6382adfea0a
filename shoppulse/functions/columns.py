"""Helpers for building plans column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns that later filters and projections reuse.

    Catalyst substitutes a projected expression into every filter pushed
    below it and into every later reference, so a parse used ten times
    would run ten times per row. Producing the columns from a one-element
    generator keeps them as plain attributes: each runs once per row, while
    filters on the input columns still reach the scan.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
