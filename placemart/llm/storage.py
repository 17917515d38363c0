"""Tables written once to the shared scratch folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from placemart.session import new_scratch_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared scratch folder and read it back.

    Cuts the lineage: later plans read files that every executor can reach, so
    a lost executor repeats only its part of the current step.
    """
    path = new_scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
