"""Versioned snapshots of a table on plain Parquet: each write is a new numbered version.

Version ``N`` lives under ``path/version=N``. Readers take the latest version or a given one;
earlier versions stay readable. Single writer per table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_VERSION = re.compile(r"/version=(\d+)/")


def versions(spark: SparkSession, path: str) -> list[int]:
    """Versions present, from the file listing (no data is read)."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:
        return []
    return sorted({int(m.group(1)) for f in files for m in [_VERSION.search(f)] if m})


def write_snapshot(df: DataFrame, path: str, version: int | None = None) -> int:
    """Store ``df`` as the next version (or as ``version``, replacing it); returns the version."""
    if version is None:
        present = versions(df.sparkSession, path)
        version = (present[-1] + 1) if present else 0
    df.write.mode("overwrite").parquet(f"{path}/version={version}")
    return version


def read_snapshot(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The latest version, or the given one."""
    if version is None:
        present = versions(spark, path)
        if not present:
            raise FileNotFoundError(f"no snapshot under {path}")
        version = present[-1]
    return spark.read.parquet(f"{path}/version={version}").withColumn("version", F.lit(version).cast("bigint"))
