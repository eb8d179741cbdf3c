"""Stored tables with all-or-nothing replacement.

Every build writes a table into a fresh version folder and only then records
a commit marker naming that version. Readers take the newest committed
version, so a build stopped midway never leaves a partial table as the
current one, and a restarted build simply writes another version. Nothing is
deleted: older versions stay until an operator's retention policy removes
them.

Layout under the store root::

    <root>/<table>/versions/<version>/   parquet data (optionally partitioned)
    <root>/<table>/commits/<version>/    one JSON line: the version, the table's schema and partition columns

Reads always use the recorded schema, so an empty table (which has no data
files to infer a schema from) reads back with its columns, and partition
columns return to their original position.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def _new_version() -> str:
    # Sortable by time, unique across concurrent writers.
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Named parquet tables under one root folder, replaced atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _record(self, name: str) -> dict | None:
        try:
            commits = self.spark.read.text(f"{self._table_dir(name)}/commits/*")
        except AnalysisException:
            return None
        row = commits.agg(F.max("value").alias("v")).first()
        if row is None or row["v"] is None:
            return None
        return json.loads(row["v"].split("\t", 1)[1])

    def current_version(self, name: str) -> str | None:
        """Newest committed version of a table, or None if it was never stored."""
        record = self._record(name)
        return record["version"] if record else None

    def partitioning(self, name: str) -> list[str]:
        """Columns whose values split the current version of a table into folders."""
        return (self._record(name) or {}).get("partition_by", [])

    def exists(self, name: str) -> bool:
        return self._record(name) is not None

    def path(self, name: str) -> str:
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return f"{self._table_dir(name)}/versions/{version}"

    def _read_version(self, name: str, version: str, schema: T.StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(f"{self._table_dir(name)}/versions/{version}")
        return df.select(*[F.col(f"`{f.name}`") for f in schema.fields])

    def read(self, name: str) -> DataFrame:
        record = self._record(name)
        if record is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self._read_version(name, record["version"], T.StructType.fromJson(record["schema"]))

    def replace(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Write ``df`` as the new current version of ``name`` and return it.

        The data is written first; the commit marker is written only after
        the data write has succeeded, so readers never see a half-written
        version.
        """
        version = _new_version()
        target = f"{self._table_dir(name)}/versions/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        record = json.dumps(
            {"version": version, "schema": json.loads(df.schema.json()), "partition_by": list(partition_by or ())}
        )
        # The version leads the line, so the newest commit sorts last.
        marker = self.spark.createDataFrame([(f"{version}\t{record}",)], "value string").coalesce(1)
        marker.write.mode("errorifexists").text(f"{self._table_dir(name)}/commits/{version}")
        return self._read_version(name, version, df.schema)

    def replace_partitions(self, df: DataFrame, name: str) -> DataFrame:
        """Replace those partitions of the current version in which ``df`` has rows; return the table.

        Files of all other partitions stay as they are. Spark swaps the new
        partitions in after writing all of them. That is not one step, so
        ``df`` must be something that can be made again if a stop comes in
        between, and must not read the table itself.
        """
        stored, partition_by = self.read(name), self.partitioning(name)
        if not partition_by:
            raise ValueError(f"table {name!r} is stored without partitions")
        writer = df.select(*stored.columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_by).parquet(self.path(name))
        return self.read(name)
