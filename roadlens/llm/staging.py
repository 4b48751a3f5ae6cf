"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadlens.sources.lake import new_run_dir


def staged(df: DataFrame, tag: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared scratch space and read it back.

    This cuts lineage: what follows survives the loss of executors without
    repeating the work before it, and reads one fixed set of rows.
    """
    path = new_run_dir(df.sparkSession, tag)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
