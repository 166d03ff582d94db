"""Crawling a file tree into documents, and compacting many small files into few."""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Files that one task fills when small files are compacted.
FILES_PER_TASK = 64


def file_name(path: Column) -> Column:
    """The text after the last '/'."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def crawl_rule(path: Column, name_contains: str = "md") -> Column:
    """Names containing ``name_contains`` (case-sensitive), except those starting with '_' or '.'."""
    name = file_name(path)
    return name.contains(name_contains) & ~name.startswith("_") & ~name.startswith(".")


def crawl_documents(spark: SparkSession, root: str, name_contains: str = "md") -> DataFrame:
    """Walk a folder tree recursively into (key, file_name, document), one row per matching file.

    The key is the MD5 of the path relative to ``root``; the text is read whole and unchanged.
    Spark's file reader skips names starting with '_' or '.', as the crawl rule does. It reads no files of zero
    length but lists them, so a listed file that gives no row is an empty document.
    """
    raw = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
           .option("pathGlobFilter", f"*{name_contains}*").load(root))
    base = root.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _escape(base.split(":", 1)[-1].lstrip("/")), "")
    listed = spark.createDataFrame([(re.sub("^file:/+", "file:/", unquote(f)),) for f in raw.inputFiles()], "path string")
    out = listed.join(raw.select("path", "content"), "path", "left").select(
        rel.alias("path"), F.coalesce(F.decode(F.col("content"), "UTF-8"), F.lit("")).alias("document"))
    return out.where(crawl_rule(F.col("path"), name_contains)).select(
        F.md5("path").alias("key"), file_name(F.col("path")).alias("file_name"), "document")


def _escape(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in s)


def _fill_files(df: DataFrame, target_bytes: int) -> DataFrame:
    """``df`` with the task and, within it, the number of the file that each row goes to, filled one by one."""
    size = sum(F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns)
    schema = T.StructType([*df.schema.fields, T.StructField("__task", T.IntegerType()), T.StructField("__file", T.IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, file, used = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            files = []
            for n in batch.column("__size").to_pylist():
                if used and used + n > target_bytes:
                    file, used = file + 1, 0
                used += n
                files.append(file)
            added = pa.array([task] * len(files), pa.int32()), pa.array(files, pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], schema.names)

    return df.withColumn("__size", size).mapInArrow(run, schema)


def compact_files(spark: SparkSession, src: DataFrame | str, dst: str, target_bytes: int = 1 << 20,
                  fmt: str = "parquet") -> int:
    """Rewrite the files under ``src`` (a folder, or a DataFrame reading it) as files of at most
    ``target_bytes`` each under ``dst``; a single larger row has a file for itself.

    Bytes are those of the values as text; encoded files come out smaller. The source files are only
    read. Returns the number of files.
    """
    df = spark.read.format(fmt).load(src) if isinstance(src, str) else src
    # Opening many tiny files dominates; the rows are kept after the sizing pass so the files are
    # opened once.
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        size = sum(F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns)
        total = df.agg(F.sum(size)).first()[0] or 0
        # A task fills many files, so that the last ones, which are not full, count for little.
        filled = _fill_files(df.coalesce(1 + total // (FILES_PER_TASK * target_bytes)), target_bytes)
        tasks = filled.groupBy("__task").agg((F.max("__file") + 1).alias("n"))
        before = Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
        first = tasks.select("__task", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__first")).persist()
        files = first.agg(F.sum("n")).first()[0] or 1
        placed = filled.join(F.broadcast(first.drop("n")), "__task")
        (placed.repartitionById(files, (F.col("__first") + F.col("__file")).cast("int")).select(df.columns)
         .write.mode("errorifexists").format(fmt).save(dst))
        first.unpersist()
    finally:
        df.unpersist()
    return files
