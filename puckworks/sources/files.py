"""File sources and sinks: typed CSV, gzip CSV, lookup lists and file listings.

Two CSV formats exist for exports. The standard one has one header line,
optional ``"`` enclosure with doubled quotes inside, and treats ``NA`` and
empty fields as NULL. The raw compressed one (gzip) applies no quote
handling and no ``NA`` rule, so quote characters and ``NA`` text survive as
text; only an empty field is NULL. Both read with a declared schema and fail
on a value that does not fit its column.

Standard values may hold line breaks, so each standard file, too, is read by one
task: export large tables as many files. Gzip files cannot be split, either. Convert both to
parquet once and read the parquet afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Options of the standard export format.
STANDARD_CSV = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "NA",
    "emptyValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]['Z']",
}

# Options of the raw compressed export format: no quoting, no NA rule.
RAW_GZIP_CSV = {
    "header": "true",
    "sep": ",",
    "quote": "",
    "escape": "",
    "compression": "gzip",
    "mode": "FAILFAST",
}


def scan_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, missing: str = STANDARD_CSV["nullValue"]
) -> DataFrame:
    """Typed CSV in the standard export format; ``missing`` and empty fields are NULL."""
    return spark.read.schema(schema).options(**STANDARD_CSV | {"nullValue": missing}).csv(paths)


def scan_csv_gzip(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Typed gzip CSV in the raw format: quotes and ``NA`` stay text; empty is NULL."""
    return spark.read.schema(schema).options(**RAW_GZIP_CSV).csv(paths)


def write_csv_gzip(df: DataFrame, path: str) -> None:
    """Write ``df`` in the raw compressed format: values as plain text, NULL as empty.

    The target folder must not exist yet.
    """
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("sep", ",")
        .option("quote", "")
        .option("escape", "")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("compression", "gzip")
        .csv(path)
    )


def list_source_files(
    spark: SparkSession, base_path: str | Sequence[str], pattern: str | None = None
) -> DataFrame:
    """Files under a prefix, with their size and modification time (contents not read)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(base_path).select("path", "length", "modificationTime")
