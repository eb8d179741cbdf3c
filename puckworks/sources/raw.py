"""Raw exports: reading them with their declared schemas.

Exports mark a missing text value with ``NA``; an empty field means the same.
:func:`missing_to_null` turns both into NULL in every text column and leaves
every other value (quotes inside ids, accents, surrounding spaces) untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from puckworks import schemas

# Text that exports use for a missing value.
MISSING_MARKERS = ("NA", "")


def null_if_missing(c: Column) -> Column:
    """NULL when the text is a missing-value marker, else the text unchanged."""
    return F.when(c.isin(*MISSING_MARKERS), F.lit(None).cast("string")).otherwise(c)


def missing_to_null(df: DataFrame) -> DataFrame:
    """Apply :func:`null_if_missing` to every string column, keeping order and types."""
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(
        *[null_if_missing(F.col(c)).alias(c) if c in text else F.col(c) for c in df.columns]
    )


def table_path(base_dir: str, name: str, suffix: str = ".parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}{suffix}"


def read_declared(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a table with its declared schema; a value of another type fails the read."""
    return spark.read.schema(schema).format(fmt).load(path)


class RawTables:
    """The raw exports and lookup lists of one source folder.

    Tables are read lazily as ``<base_dir>/<name><suffix>`` with their declared
    schemas. ``raw(name)`` applies the missing-value rule; ``exported(name)``
    returns the rows exactly as delivered.
    """

    def __init__(self, spark: SparkSession, base_dir: str, suffix: str = ".parquet", fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.suffix = suffix
        self.fmt = fmt

    def path(self, name: str) -> str:
        return table_path(self.base_dir, name, self.suffix)

    def exported(self, name: str) -> DataFrame:
        schema = schemas.RAW_SCHEMAS.get(name) or schemas.LOOKUP_SCHEMAS[name]
        return read_declared(self.spark, self.path(name), schema, self.fmt)

    def raw(self, name: str) -> DataFrame:
        return missing_to_null(self.exported(name))

    def lookup(self, name: str) -> DataFrame:
        """A hand-made lookup list, text kept exactly as written."""
        return self.exported(name)
