"""Bulk operations on keyed tables: versioned wide-column cells and JSON documents by id.

Cells are rows ``(row_key, family, qualifier, version, cell_value)``. Single-key puts, gets
and deletes of a store client become set operations over whole tables: anti-joins on the cell
address, per-key maxima and window limits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELL_COLUMNS = ["row_key", "family", "qualifier", "version", "cell_value"]
ADDRESS = ["row_key", "family", "qualifier", "version"]


def valid_cells(cells: DataFrame) -> DataFrame:
    """Cells with a non-empty row key and a qualifier (an empty qualifier is valid)."""
    return cells.where((F.col("row_key") != "") & F.col("qualifier").isNotNull())


def latest_cells(cells: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Newest version of every (row_key, family, qualifier); at a tied version the largest
    non-null value wins. ``keys`` (a ``row_key`` column) restricts it to those rows."""
    src = valid_cells(cells)
    if keys is not None:
        src = src.join(keys.select("row_key").distinct(), "row_key", "left_semi")
    # Rank by version, then non-null before null, then value (code-point order).
    rank = F.struct("version", F.col("cell_value").isNotNull().alias("__has"), "cell_value")
    best = src.groupBy("row_key", "family", "qualifier").agg(F.max(rank).alias("b"))
    return best.select("row_key", "family", "qualifier", F.col("b.version").alias("version"),
                       F.col("b.cell_value").alias("cell_value"))


def cell_history(cells: DataFrame, limit: int = 2) -> DataFrame:
    """Per (row_key, family), the first ``limit`` distinct cells by qualifier, then newest
    version, then value (nulls last); ``pos`` numbers them from 1."""
    src = valid_cells(cells).distinct()
    w = Window.partitionBy("row_key", "family").orderBy(
        F.col("qualifier").asc(), F.col("version").desc(), F.col("cell_value").asc_nulls_last())
    ranked = src.withColumn("pos", F.row_number().over(w).cast("int")).where(F.col("pos") <= limit)
    return ranked.select("row_key", "family", "pos", "qualifier", "version", "cell_value")


def delete_cells(cells: DataFrame, row_prefix: str | None = None, columns: list[tuple[str, str]] = (),
                 family_at_latest: str | None = None) -> DataFrame:
    """Remove whole rows by key prefix, every version of given (family, qualifier) columns, and a
    family's cells at that row's greatest version of the family. Other rows stay as they are."""
    drop = F.lit(False)
    if row_prefix is not None:
        drop = drop | F.col("row_key").startswith(row_prefix)
    for fam, qual in columns:
        drop = drop | ((F.col("family") == fam) & (F.col("qualifier") == qual))
    out = cells
    if family_at_latest is not None:
        # Per-row maximum by a partial aggregate joined back (a wide row is not sorted in one task).
        latest = (cells.where(F.col("family") == family_at_latest).groupBy("row_key")
                  .agg(F.max("version").alias("__latest")))
        out = out.join(latest, "row_key", "left")
        drop = drop | ((F.col("family") == family_at_latest) & (F.col("version") == F.col("__latest")))
    kept = out.where(~F.coalesce(drop, F.lit(False)))
    return kept.select(*cells.columns)


def fields_to_cells(rows: DataFrame, key: Column, family: str, fields: dict[str, Column], version: Column,
                    order: Column | None = None) -> DataFrame:
    """One cell per non-null field of each row (qualifier = field name), with an optional
    ``__order`` column used to settle cells that share an address."""
    entries = F.array(*[F.struct(F.lit(q).alias("qualifier"), v.cast("string").alias("cell_value"))
                        for q, v in fields.items()])
    base = rows.select(key.alias("row_key"), F.lit(family).alias("family"), version.alias("version"),
                       (order if order is not None else F.lit(0)).alias("__order"), F.inline(entries))
    return base.where(F.col("cell_value").isNotNull() & F.col("row_key").isNotNull() & (F.col("row_key") != ""))


def put_cells(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Add new cells without overwriting: existing rows stay unchanged, a new cell whose address
    is already present is skipped, and new cells sharing an address keep the greatest ``__order``."""
    best = new.groupBy(*ADDRESS).agg(F.max_by("cell_value", "__order").alias("cell_value"))
    fresh = best.join(existing.select(*ADDRESS).distinct(), ADDRESS, "left_anti")
    return existing.select(*CELL_COLUMNS).unionByName(fresh.select(*CELL_COLUMNS))


def json_document(fields: dict[str, Column]) -> Column:
    """Compact JSON object with keys in the given order; null fields are left out."""
    return F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()]))


def unpack_json(doc: Column) -> Column:
    """Parse a JSON object into (name string, age int, tags array<string>).

    A missing field, a value of another JSON type, or an unparsable document gives null for the
    affected fields.
    """
    v = F.try_parse_json(doc)
    obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    age_item = F.try_variant_get(v, "$.age", "variant")
    age_type = F.schema_of_variant(age_item)
    age = F.when(age_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(v, "$.age", "int"))
    # An empty array has no element type.
    tags = F.when(F.schema_of_variant(F.try_variant_get(v, "$.tags", "variant")).isin("ARRAY<STRING>", "ARRAY<VOID>")
                  & ~F.coalesce(F.exists(F.try_variant_get(v, "$.tags", "array<string>"), lambda t: t.isNull()), F.lit(False)),
                  F.try_variant_get(v, "$.tags", "array<string>"))
    name = F.when(F.schema_of_variant(F.try_variant_get(v, "$.name", "variant")) == "STRING",
                  F.try_variant_get(v, "$.name", "string"))
    return F.when(obj, F.struct(name.alias("name"), age.alias("age"), tags.alias("tags"))).otherwise(
        F.lit(None).cast(T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType()),
                                       T.StructField("tags", T.ArrayType(T.StringType()))])))


def upsert_documents(index: DataFrame, incoming: DataFrame, id_col: str, order: str | None = None) -> DataFrame:
    """Replace whole documents by id; among incoming copies of an id the greatest ``order`` wins.
    Incoming rows without an id are appended."""
    with_id = incoming.where(F.col(id_col).isNotNull())
    if order is not None:
        latest = with_id.groupBy(id_col).agg(F.max_by(F.struct(*incoming.columns), order).alias("__d")).select("__d.*")
    else:
        latest = with_id.dropDuplicates([id_col])
    kept = index.join(latest.select(id_col), id_col, "left_anti")
    return kept.unionByName(latest.select(*index.columns)).unionByName(
        incoming.where(F.col(id_col).isNull()).select(*index.columns))


def term_query(docs: DataFrame, field: str | None = None, value=None, limit: int | None = None,
               order: str | None = None) -> DataFrame:
    """Exact-term match (case-sensitive): all hits, the first ``limit`` by ``order``, or all
    documents when no field is given. A field that holds a list matches by any of its elements."""
    if field is None:
        hits = docs
    elif isinstance(docs.schema[field].dataType, T.ArrayType):
        hits = docs.where(F.array_contains(field, value))
    else:
        hits = docs.where(F.col(field) == F.lit(value))
    if limit is not None:
        hits = hits.orderBy(order).limit(limit)
    return hits


def terms_query(docs: DataFrame, field: str, terms: DataFrame, term: str) -> DataFrame:
    """Every (term, document) where an element of the list ``field`` equals one of many terms, each pair once."""
    elements = docs.withColumn(term, F.explode(F.array_distinct(field)))
    return elements.join(terms.select(term).distinct(), term)


def delete_by_query(docs: DataFrame, field: str, value) -> DataFrame:
    """Every document except exact matches; documents with a null field stay."""
    return docs.where(~F.coalesce(F.col(field) == F.lit(value), F.lit(False)))
