"""Intermediate tables in the shared folder of a cluster."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from puckworks.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a fresh folder under the session's shared folder and read it back.

    Later steps then read files that every executor can reach, so a lost
    executor costs no recomputation of what came before. The folder stays
    after the job, since the returned frame is read lazily.
    """
    path = f"{shared_dir(df.sparkSession)}/puckworks/intermediate/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
