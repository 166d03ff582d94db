"""Parallel paged reads of a table over half-open ranges of an ordered key.

The first page is open below and holds the null keys, the last is open above, so every row is read once.
Each page is one task; no list of keys is gathered.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession


def page_options(key: str, least: object, most: object, rows: int, page_rows: int) -> dict[str, str]:
    """Options that make Spark's JDBC source read ranges of ``key`` of about ``page_rows`` rows, if keys lie evenly.

    The source quotes the key and writes numbers, dates and times as its database wants them. A table without a
    key needs no pages.
    """
    if least is None:
        return {}
    return {"partitionColumn": key, "lowerBound": str(least), "upperBound": str(most),
            "numPartitions": str(max(1, math.ceil(rows / page_rows)))}


def read_jdbc_paged(spark: SparkSession, url: str, table: str, key: str, page_rows: int,
                    properties: dict | None = None) -> DataFrame:
    """Read a JDBC table with one task per page of ``key``, a number, date or time."""
    source = spark.read.format("jdbc").options(url=url, **(properties or {}))
    least, most, rows = source.option("query", f"SELECT MIN({key}), MAX({key}), COUNT(*) FROM {table}").load().first()
    source = spark.read.format("jdbc").options(url=url, dbtable=table, **(properties or {}))
    return source.options(**page_options(key, least, most, rows, page_rows)).load()


def read_pages(source: DataFrame, key: str, page_rows: int) -> DataFrame:
    """The same pages over any DataFrame standing for the database table, dealt from one scan."""
    return source.repartitionByRange(max(1, math.ceil(source.count() / page_rows)), key)


def append_by_position(df: DataFrame, table: str) -> None:
    """Append to a warehouse table, matching columns by position."""
    df.write.mode("append").insertInto(table)
