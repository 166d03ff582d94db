"""Connected-component jobs over the people link graph and the co-rated movie graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.graph import connected_components, influence
from lodestar.operators.recommend import item_pair_counts, to_preferences
from lodestar.sources.tables import read_table


def person_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person with the smallest id of its link component (direction, rel and repeats ignored;
    ids found only in links still connect people)."""
    people = read_table(spark, tables_dir, "people")
    links = read_table(spark, tables_dir, "links")
    comp = connected_components(people.select(F.col("person_id").alias("id")), links, "id")
    return people.join(comp, people.person_id == comp.id).select("component", comp.id, "name")


def co_rated_movie_components(spark: SparkSession, tables_dir: str, min_users: int = 5) -> DataFrame:
    """Movies grouped by a graph linking movies rated by at least ``min_users`` common users."""
    movies = read_table(spark, tables_dir, "movies")
    pairs = item_pair_counts(to_preferences(read_table(spark, tables_dir, "ratings")))
    ids = movies.select("movie_id")
    edges = (pairs.where(F.col("n_ij") >= min_users)
             .join(ids.withColumnRenamed("movie_id", "item_i"), "item_i", "left_semi")
             .join(ids.withColumnRenamed("movie_id", "item_j"), "item_j", "left_semi")
             .select(F.col("item_i").alias("src"), F.col("item_j").alias("dst")))
    comp = connected_components(ids.withColumnRenamed("movie_id", "id"), edges, "id")
    return movies.join(comp, movies.movie_id == comp.id).select("component", "movie_id", "title")


def person_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's influence: links from influential people who link to few others count most."""
    people = read_table(spark, tables_dir, "people").select("person_id", "name")
    values = influence(read_table(spark, tables_dir, "links"))
    return people.join(values.withColumnRenamed("id", "person_id"), "person_id", "left").select(
        "person_id", "name", F.coalesce("influence", F.lit(0.15)).alias("influence"))


PERSON_COMPONENTS_SQL = """WITH RECURSIVE
e AS (SELECT src AS a, dst AS b FROM links WHERE src <> dst UNION SELECT dst, src FROM links WHERE src <> dst),
v AS (SELECT person_id AS id FROM people UNION SELECT a FROM e),
reach(id, r) AS (SELECT id, id FROM v UNION SELECT reach.id, e.b FROM reach JOIN e ON e.a = reach.r)
SELECT min(r) AS component, p.person_id AS id, p.name FROM people p JOIN reach ON reach.id = p.person_id
GROUP BY p.person_id, p.name"""
CO_RATED_MOVIE_COMPONENTS_SQL = """WITH RECURSIVE
b AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating IS NOT NULL AND movie_id IN (SELECT movie_id FROM movies)),
p AS (SELECT x.movie_id AS a, y.movie_id AS b FROM b x JOIN b y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id
      GROUP BY 1, 2 HAVING count(*) >= 5),
reach(id, r) AS (SELECT movie_id, movie_id FROM movies UNION SELECT reach.id, p.b FROM reach JOIN p ON p.a = reach.r)
SELECT min(r) AS component, m.movie_id, m.title FROM movies m JOIN reach ON reach.id = m.movie_id GROUP BY m.movie_id, m.title"""
