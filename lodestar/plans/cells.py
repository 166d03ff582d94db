"""Wide-column store jobs: loads, scans, history, deletes and JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import keyed
from lodestar.operators.changes import current_rows, latest_changes, row_versions
from lodestar.operators.positions import global_position
from lodestar.session import stored
from lodestar.sources.tables import read_table


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cells")


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "row_changes").dropDuplicates(["seq"])


def latest_cell_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.latest_cells(_cells(spark, tables_dir))


def cell_version_history(spark: SparkSession, tables_dir: str, limit: int = 2) -> DataFrame:
    return keyed.cell_history(_cells(spark, tables_dir), limit)


def cell_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete rows keyed 'f…', every version of stat:logins, and each row's newest doc cells."""
    return keyed.delete_cells(_cells(spark, tables_dir), row_prefix="f", columns=[("stat", "logins")],
                              family_at_latest="doc")


def cell_json_unpack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest doc:json cell of each row parsed into typed columns."""
    docs = _cells(spark, tables_dir).where(
        (F.col("family") == "doc") & (F.col("qualifier") == "json") & (F.col("row_key") != ""))
    newest = keyed.latest_cells(docs)
    return newest.select("row_key", keyed.unpack_json(F.col("cell_value")).alias("d")).select(
        "row_key", "d.name", "d.age", "d.tags")


def _member_key(id_col: str = "id"):
    return F.md5(F.col(id_col).cast("string"))


def cell_store_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert and update changes put into the store as info:name and info:age cells; the store is written anew in bulk."""
    changes = _changes(spark, tables_dir).where(F.col("op").isin("insert", "update"))
    new = keyed.fields_to_cells(changes, _member_key(), "info", {"name": F.col("name"), "age": F.col("age")},
                                F.unix_millis("changed_at"), F.col("seq"))
    return stored(keyed.put_cells(_cells(spark, tables_dir), new), "cell-store")


def member_json_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current member as one compact JSON doc:json cell."""
    members = current_rows(latest_changes(_changes(spark, tables_dir), ["id"], "seq"))
    doc = keyed.json_document({"id": F.col("id"), "name": F.col("name"), "age": F.col("age")})
    return members.select(_member_key().alias("row_key"), F.lit("doc").alias("family"), F.lit("json").alias("qualifier"),
                          F.unix_millis("changed_at").alias("version"), doc.alias("cell_value"))


def member_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every member with the time it was valid, to read the member table as of any time."""
    versions = row_versions(_changes(spark, tables_dir), ["id"], "seq", "changed_at")
    return versions.select("id", "seq", "name", "age", "valid_from", "valid_to")


def parse_cell_lines(lines: DataFrame, family: str, base_version: int, position: str = "pos") -> DataFrame:
    """``key#value#qualifier`` lines as cells: row key is the MD5 of the key, version is
    ``base_version`` plus the line's position."""
    v = F.col("value")
    first = F.instr(v, "#")
    key = F.substr(v, F.lit(1), first - 1)
    rest = F.substr(v, first + 1, F.length(v))
    last = F.length(rest) - F.instr(F.reverse(rest), "#") + 1
    value = F.substr(rest, F.lit(1), last - 1)
    qualifier = F.substr(rest, last + 1, F.length(rest))
    return lines.select(F.md5(F.encode(key, "UTF-8")).alias("row_key"), F.lit(family).alias("family"),
                        qualifier.alias("qualifier"), (F.lit(base_version) + F.col(position)).cast("bigint").alias("version"),
                        value.alias("cell_value"))


def versioned_cell_load(spark: SparkSession, tables_dir: str, base_version: int = 1000) -> DataFrame:
    """People with names as ``id#name#name`` lines, loaded as versioned info cells."""
    people = read_table(spark, tables_dir, "people").where(F.col("name").isNotNull())
    positioned = global_position(people, "person_id", "pos")
    lines = positioned.select(F.concat(F.col("person_id").cast("string"), F.lit("#"), F.col("name"),
                                       F.lit("#name")).alias("value"), "pos")
    return parse_cell_lines(lines, "info", base_version)


_VALID = "v AS (SELECT * FROM cells WHERE row_key <> '' AND qualifier IS NOT NULL)"
LATEST_CELL_VALUES_SQL = f"""WITH {_VALID}
SELECT row_key, family, qualifier, max(version) AS version,
  max({{'v': version, 'h': cell_value IS NOT NULL, 'c': cell_value}}).c AS cell_value FROM v GROUP BY 1, 2, 3"""
CELL_VERSION_HISTORY_SQL = f"""WITH {_VALID}, d AS (SELECT DISTINCT * FROM v),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family ORDER BY qualifier, version DESC, cell_value NULLS LAST) AS pos FROM d)
SELECT row_key, family, CAST(pos AS INTEGER) AS pos, qualifier, version, cell_value FROM r WHERE pos <= 2"""
CELL_DELETES_SQL = """WITH m AS (SELECT row_key, max(version) AS mv FROM cells WHERE family = 'doc' GROUP BY row_key)
SELECT c.row_key, c.family, c.qualifier, c.version, c.cell_value FROM cells c LEFT JOIN m ON m.row_key = c.row_key
WHERE NOT coalesce(starts_with(c.row_key, 'f') OR (c.family = 'stat' AND c.qualifier = 'logins')
                   OR (c.family = 'doc' AND c.version = m.mv), false)"""
CELL_JSON_UNPACK_SQL = """WITH d AS (SELECT * FROM cells WHERE family = 'doc' AND qualifier = 'json' AND row_key <> ''),
b AS (SELECT row_key, max({'v': version, 'h': cell_value IS NOT NULL, 'c': cell_value}).c AS doc FROM d GROUP BY row_key),
j AS (SELECT row_key, try_cast(doc AS JSON) AS j FROM b)
SELECT row_key,
  CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.name') = 'VARCHAR' THEN j ->> '$.name' END AS name,
  CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.age' AS INTEGER) END AS age,
  CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.tags') = 'ARRAY'
        AND coalesce(list_bool_and(list_transform(CAST(json_extract(j, '$.tags') AS JSON[]), lambda x: json_type(x) = 'VARCHAR')), true)
       THEN CAST(json_extract(j, '$.tags') AS VARCHAR[]) END AS tags
FROM j"""
_CHANGES = "ch AS (SELECT DISTINCT ON (seq) * FROM row_changes)"
CELL_STORE_LOAD_SQL = f"""WITH {_CHANGES},
n AS (SELECT md5(CAST(id AS VARCHAR)) AS row_key, 'info' AS family, q.qualifier, epoch_ms(changed_at) AS version, q.v AS cell_value, seq
      FROM ch, (VALUES ('name'), ('age')) q0(qualifier), LATERAL (SELECT q0.qualifier, CASE q0.qualifier WHEN 'name' THEN name ELSE CAST(age AS VARCHAR) END AS v) q
      WHERE op IN ('insert', 'update') AND q.v IS NOT NULL),
b AS (SELECT row_key, family, qualifier, version, arg_max(cell_value, seq) AS cell_value FROM n GROUP BY 1, 2, 3, 4),
f AS (SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM cells c WHERE c.row_key = b.row_key AND c.family = b.family
      AND c.qualifier = b.qualifier AND c.version = b.version))
SELECT row_key, family, qualifier, version, cell_value FROM cells
UNION ALL SELECT row_key, family, qualifier, version, cell_value FROM f"""
MEMBER_JSON_CELLS_SQL = f"""WITH {_CHANGES}, l AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT md5(CAST(id AS VARCHAR)) AS row_key, 'doc' AS family, 'json' AS qualifier, epoch_ms(changed_at) AS version,
  '{{' || concat_ws(',', '"id":' || CAST(id AS VARCHAR), CASE WHEN name IS NOT NULL THEN '"name":' || CAST(to_json(name) AS VARCHAR) END,
    CASE WHEN age IS NOT NULL THEN '"age":' || CAST(age AS VARCHAR) END) || '}}' AS cell_value FROM l WHERE op <> 'delete'"""
VERSIONED_CELL_LOAD_SQL = """WITH p AS (SELECT person_id, name, row_number() OVER (ORDER BY person_id) - 1 AS pos FROM people WHERE name IS NOT NULL)
SELECT md5(CAST(person_id AS VARCHAR)) AS row_key, 'info' AS family, 'name' AS qualifier, 1000 + pos AS version, name AS cell_value FROM p"""
MEMBER_HISTORY_SQL = f"""WITH {_CHANGES},
v AS (SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY seq) AS valid_to FROM ch)
SELECT id, seq, name, age, changed_at AS valid_from, valid_to FROM v WHERE op <> 'delete'"""
