"""Exactly-once outputs of micro-batches.

Structured Streaming replays a micro-batch after a restart when its commit
was not recorded. Each batch therefore writes its outputs into fresh attempt
folders and then one commit marker naming them. A replayed batch whose
marker exists is skipped; a replayed batch whose earlier attempt died before
its marker simply writes new attempt folders, and the orphaned ones are
never read. Readers see only committed outputs, so no line is lost or
counted twice however often the job stops and restarts.

Layout under the ledger root::

    <root>/<output>/batch=<id>-<attempt>/   parquet data of one batch attempt
    <root>/commits/<id>-<attempt>/          JSON line: output name -> attempt folder
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


class BatchLedger:
    """Committed per-batch outputs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits: dict[int, dict] | None = None

    def commits(self) -> dict[int, dict]:
        """Committed batches: batch id -> {output name: {"path", "schema"}}."""
        if self._commits is None:
            try:
                rows = self.spark.read.text(f"{self.root}/commits/*").collect()
            except AnalysisException:
                rows = []
            self._commits = {}
            for r in rows:
                record = json.loads(r["value"])
                self._commits[int(record["batch_id"])] = record["outputs"]
        return self._commits

    def is_committed(self, batch_id: int) -> bool:
        return batch_id in self.commits()

    def write(self, batch_id: int, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> dict:
        """Write one output of a batch attempt; returns its record for :meth:`commit`."""
        path = f"{self.root}/{name}/batch={batch_id:012d}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return {"path": path, "schema": json.loads(df.schema.json())}

    def commit(self, batch_id: int, outputs: dict[str, dict]) -> None:
        record = json.dumps({"batch_id": batch_id, "outputs": outputs})
        marker = self.spark.createDataFrame([(record,)], "value string").coalesce(1)
        # A stop while this is written leaves a folder without data, which a rerun must not run into.
        marker.write.mode("errorifexists").text(f"{self.root}/commits/{batch_id:012d}-{uuid.uuid4().hex[:12]}")
        self.commits()[batch_id] = outputs

    def newest(self, name: str) -> int:
        """The newest committed batch that wrote an output, or -1."""
        return max((batch for batch, outputs in self.commits().items() if name in outputs), default=-1)

    def read_all(self, name: str, schema: T.StructType, after: int = -1) -> DataFrame:
        """Union of an output over every committed batch later than ``after`` (empty when none)."""
        paths = [o[name]["path"] for batch, o in sorted(self.commits().items()) if name in o and batch > after]
        if not paths:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*paths)
        return df.select(*[F.col(f"`{f.name}`") for f in schema.fields])

    def read_latest(self, name: str, schema: T.StructType) -> DataFrame:
        """The output as written by the newest committed batch that wrote it."""
        for _, outputs in sorted(self.commits().items(), reverse=True):
            if name in outputs:
                df = self.spark.read.schema(schema).parquet(outputs[name]["path"])
                return df.select(*[F.col(f"`{f.name}`") for f in schema.fields])
        return self.spark.createDataFrame([], schema)


def run_available(stream: DataFrame, process, checkpoint: str) -> None:
    """Run a stream over everything available now, one ``process(df, batch_id)`` per batch."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
