"""Declared schemas of the system's tables and a typed reader.

Reading with a declared schema (rather than trusting whatever a file carries) keeps the column
types of every job stable; ``try_cast`` turns text sources into the same types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "movies": T.StructType([
        T.StructField("movie_id", T.LongType()), T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType())]),
    "ratings": T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()), T.StructField("rated_at", T.TimestampType())]),
    "messages": T.StructType([
        T.StructField("topic", T.StringType()), T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()), T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()), T.StructField("produced_at", T.TimestampType())]),
    "word_rules": T.StructType([
        T.StructField("rule", T.StringType()), T.StructField("word", T.StringType()),
        T.StructField("threshold", T.IntegerType()), T.StructField("effective_at", T.TimestampType())]),
    "alert_feed": T.StructType([
        T.StructField("feed_offset", T.LongType()), T.StructField("value", T.StringType()),
        T.StructField("arrived_at", T.TimestampType())]),
    "logins": T.StructType([
        T.StructField("login_id", T.LongType()), T.StructField("user_id", T.LongType()),
        T.StructField("ip", T.StringType()), T.StructField("login_type", T.StringType()),
        T.StructField("login_at", T.TimestampType())]),
    "row_changes": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()), T.StructField("op", T.StringType()),
        T.StructField("seq", T.LongType()), T.StructField("changed_at", T.TimestampType())]),
    "cells": T.StructType([
        T.StructField("row_key", T.StringType()), T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()), T.StructField("version", T.LongType()),
        T.StructField("cell_value", T.StringType())]),
    "files": T.StructType([
        T.StructField("path", T.StringType()), T.StructField("body", T.StringType()),
        T.StructField("modified_at", T.TimestampType()), T.StructField("size_bytes", T.LongType())]),
    "snippets": T.StructType([
        T.StructField("snippet_id", T.LongType()), T.StructField("text", T.StringType()),
        T.StructField("label", T.DoubleType())]),
    "samples": T.StructType([
        T.StructField("sample_id", T.LongType()), T.StructField("label", T.DoubleType()),
        T.StructField("features", T.ArrayType(T.DoubleType())), T.StructField("weight", T.DoubleType())]),
    "people": T.StructType([
        T.StructField("person_id", T.LongType()), T.StructField("name", T.StringType())]),
    "links": T.StructType([
        T.StructField("src", T.LongType()), T.StructField("dst", T.LongType()),
        T.StructField("rel", T.StringType())]),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the system with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project and ``try_cast`` columns to a declared schema; unparsable text becomes null."""
    return df.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_delimited(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
                   schema: T.StructType | None = None) -> DataFrame:
    """Read comma files with a header or pipe files without; all strings unless a schema is given.

    Text is read as strings and then cast, so a malformed field becomes null instead of failing
    the job.
    """
    reader = spark.read.option("sep", sep).option("header", header).option("escape", '"')
    if schema is None:
        return reader.csv(path)
    text = reader.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
    return cast_to_schema(text.csv(path), schema)


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> None:
    """Write delimited text that :func:`read_delimited` reads back unchanged (quotes doubled)."""
    (df.write.option("sep", sep).option("header", header).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``."""
    return spark.read.text(path)
