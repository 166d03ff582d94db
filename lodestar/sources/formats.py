"""Other formats: delimited text output, LIBSVM labelled vectors and JDBC tables."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_text(df: DataFrame, path: str, sep: str = "\t", array_sep: str = ",") -> None:
    """Write rows as delimited text lines; array columns are joined by ``array_sep``."""
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.ArrayType):
            c = F.array_join(F.transform(c, lambda x: x.cast("string")), array_sep)
        fields.append(F.coalesce(c.cast("string"), F.lit("")))
    df.select(F.concat_ws(sep, *fields).alias("value")).write.text(path)


def write_libsvm(df: DataFrame, path: str, label: str = "label", features: str = "features") -> None:
    """Labelled vectors (an array or a vector column) as a LIBSVM text file."""
    feats = F.col(features)
    if isinstance(df.schema[features].dataType, T.ArrayType):
        feats = array_to_vector(features)
    df.select(F.col(label).cast("double").alias("label"), feats.alias("features")).write.format("libsvm").save(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """(label, features) rows from a LIBSVM file; give ``num_features`` to skip the extra pass that
    finds the width."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None) -> DataFrame:
    """A JDBC table, or a parenthesised query with an alias; filters and columns push down."""
    return spark.read.jdbc(url, table_or_query, properties=properties or {})
