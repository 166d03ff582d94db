"""Document jobs: the alert document index, the file-share crawl and TF-IDF keywords."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions import text, times
from lodestar.operators import keyed, tfidf
from lodestar.session import stored, work_dir
from lodestar.sources.files import crawl_rule, file_name
from lodestar.sources.messages import read_messages
from lodestar.sources.tables import read_table

INDEX_SCHEMA = T.StructType([T.StructField("doc_id", T.StringType()), T.StructField("word", T.StringType()),
                             T.StructField("event_ms", T.LongType()), T.StructField("raw", T.StringType())])


def alert_documents(messages: DataFrame) -> DataFrame:
    """One document per alert record: doc_id 'alerts-partition-offset', word, event_ms, raw."""
    v = F.col("value")
    sep = F.instr(v, times.ALERT_SEPARATOR) > 0
    return messages.where(F.col("topic") == "alerts").select(
        F.concat(F.lit("alerts-"), F.col("kafka_partition").cast("string"), F.lit("-"),
                 F.col("msg_offset").cast("string")).alias("doc_id"),
        F.when(sep, times.before_first(v, times.ALERT_SEPARATOR)).alias("word"),
        times.digits_to_millis(times.after_first(v, times.ALERT_SEPARATOR)).alias("event_ms"),
        v.alias("raw"), F.col("produced_at").alias("__order"))


def messages_to_doc_index(spark: SparkSession, tables_dir: str, index: DataFrame | None = None) -> DataFrame:
    """Upsert alert records, read from the earliest offset, into a document index by doc_id;
    a redelivered record replaces its own document."""
    current = index if index is not None else spark.createDataFrame([], INDEX_SCHEMA)
    incoming = alert_documents(read_messages(spark, tables_dir))
    return keyed.upsert_documents(current.withColumn("__order", F.lit(None).cast("timestamp")), incoming,
                                  "doc_id", "__order").drop("__order")


def term_lookup(spark: SparkSession, tables_dir: str, term: str = "timeout") -> DataFrame:
    index = messages_to_doc_index(spark, tables_dir)
    return keyed.term_query(index, "word", term).select("doc_id", "word", "event_ms")


def delete_by_term(spark: SparkSession, tables_dir: str, term: str = "timeout") -> DataFrame:
    index = messages_to_doc_index(spark, tables_dir)
    return keyed.delete_by_query(index, "word", term).select("doc_id", "word", "event_ms")


def _crawled(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "files")
    return files.where(crawl_rule(F.col("path"))).select(
        F.md5(F.col("path")).alias("key"), file_name(F.col("path")).alias("file_name"),
        F.col("body").alias("document"))


def document_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per file whose name contains 'md' (not hidden or '_'-prefixed), keyed by the
    MD5 of its path and stored in a new document index."""
    docs = _crawled(spark, tables_dir)
    return stored(keyed.upsert_documents(spark.createDataFrame([], docs.schema), docs, "key"), "document-index")


def prepare_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "files")
    return files.select("path", text.letter_terms(F.col("body")).alias("terms"))


def vocabulary_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = prepare_terms(spark, tables_dir)
    return tfidf.vocabulary_tfidf(docs, "path").select("path", "term", "weight")


def document_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl, weigh terms by TF-IDF over the crawled documents, keep each one's ten best terms and
    upsert the documents with their keywords into a document index by key."""
    return _index_keywords(spark, _crawled(spark, tables_dir), text.letter_terms)


def _index_keywords(spark: SparkSession, docs: DataFrame, tokenize: Callable[[Column], Column],
                    stop_words: DataFrame | None = None) -> DataFrame:
    """Store each document's ten best terms in a new document index and return it as stored."""
    terms = docs.select("key", tokenize(F.col("document")).alias("terms"))
    best = tfidf.top_terms(tfidf.vocabulary_tfidf(terms, "key", stop_words=stop_words), "key", 10)
    found = docs.select("key", "file_name").join(best, "key", "left").select(
        "key", "file_name", F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords"))
    path = work_dir(spark, "document-index")
    keyed.upsert_documents(spark.createDataFrame([], found.schema), found, "key").write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def keyword_document_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that carry a word that alerts are raised about among their keywords.

    Blacklisted words are no keywords: they are left out before terms are counted.
    """
    rules = read_table(spark, tables_dir, "word_rules").where("rule = 'blacklist'")
    stop_words = rules.select(F.lower(F.trim("word")).alias("term")).distinct()
    index = _index_keywords(spark, _crawled(spark, tables_dir), text.letter_terms, stop_words)
    searched = read_messages(spark, tables_dir).where("topic = 'alerts' AND msg_key IS NOT NULL").select(
        F.col("msg_key").alias("searched")).distinct()
    return keyed.terms_query(index, "keywords", searched, "searched").select("searched", "key", "file_name", "keywords")


_INDEX_SQL = """a AS (SELECT DISTINCT ON (kafka_partition, msg_offset) * FROM messages WHERE topic = 'alerts'),
idx AS (SELECT 'alerts-' || kafka_partition || '-' || msg_offset AS doc_id,
  CASE WHEN strpos(value, '#&#') > 0 THEN substr(value, 1, strpos(value, '#&#') - 1) END AS word,
  CASE WHEN strpos(value, '#&#') > 0 AND regexp_full_match(substr(value, strpos(value, '#&#') + 3), '[0-9]+')
       THEN TRY_CAST(substr(value, strpos(value, '#&#') + 3) AS BIGINT) END AS event_ms, value AS raw FROM a)"""
MESSAGES_TO_DOC_INDEX_SQL = f"WITH {_INDEX_SQL} SELECT doc_id, word, event_ms, raw FROM idx"
TERM_LOOKUP_SQL = f"WITH {_INDEX_SQL} SELECT doc_id, word, event_ms FROM idx WHERE word = 'timeout'"
DELETE_BY_TERM_SQL = f"WITH {_INDEX_SQL} SELECT doc_id, word, event_ms FROM idx WHERE word IS DISTINCT FROM 'timeout'"
DOCUMENT_CRAWL_SQL = """WITH f AS (SELECT *, regexp_extract(path, '[^/]*$') AS file_name FROM files)
SELECT md5(path) AS key, file_name, body AS document FROM f
WHERE contains(file_name, 'md') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')"""
_TERMS_SQL = r"""runs AS (SELECT path, body, regexp_extract_all(lower(body), '\p{Han}+|[^\P{L}\p{Han}]+') AS r FROM files),
terms AS (SELECT path, body, flatten(list_transform(r, lambda t: CASE WHEN regexp_full_match(t, '\p{Han}{2,}')
    THEN list_transform(range(1, length(t)), lambda i: substr(t, i, 2)) ELSE [t] END)) AS terms FROM runs)"""
_TFIDF_SQL = r"""tf AS (SELECT id, term, count(*) AS tf FROM (SELECT id, unnest(terms) AS term FROM d) GROUP BY 1, 2),
st AS (SELECT term, count(*) AS df, sum(tf) AS total FROM tf GROUP BY term),
vocab AS (SELECT term, df FROM st WHERE df >= 2 ORDER BY total DESC, term LIMIT 10000),
w AS (SELECT id, tf.term, tf * ln(((SELECT count(*) FROM d) + 1) / (df + 1)) AS weight FROM tf JOIN vocab USING (term))"""
PREPARE_TERMS_SQL = f"WITH {_TERMS_SQL} SELECT path, terms FROM terms"
VOCABULARY_TFIDF_SQL = f"""WITH {_TERMS_SQL}, d AS (SELECT path AS id, terms FROM terms), {_TFIDF_SQL}
SELECT id AS path, term, weight FROM w"""
DOCUMENT_KEYWORDS_SQL = f"""WITH {_TERMS_SQL},
c AS (SELECT md5(path) AS key, regexp_extract(path, '[^/]*$') AS file_name, terms FROM terms
      WHERE contains(regexp_extract(path, '[^/]*$'), 'md') AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_')
        AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')),
d AS (SELECT key AS id, terms FROM c), {_TFIDF_SQL},
k AS (SELECT id, list(term ORDER BY weight DESC, term) AS kw FROM w GROUP BY id)
SELECT key, file_name, coalesce(kw[1:10], []) AS keywords FROM c LEFT JOIN k ON k.id = c.key"""
KEYWORD_DOCUMENT_SEARCH_SQL = DOCUMENT_KEYWORDS_SQL.replace(
    "d AS (SELECT key AS id, terms FROM c)", """stop AS (SELECT coalesce(list(lower(trim(word, ' '))), []) AS words FROM word_rules WHERE rule = 'blacklist'),
d AS (SELECT key AS id, list_filter(terms, lambda t: NOT list_contains(words, t)) AS terms FROM c, stop)""").replace(
    "SELECT key, file_name, coalesce(kw[1:10], []) AS keywords FROM c LEFT JOIN k ON k.id = c.key",
    """SELECT searched, key, file_name, kw[1:10] AS keywords FROM c JOIN k ON k.id = c.key
JOIN (SELECT DISTINCT msg_key AS searched FROM messages WHERE topic = 'alerts') ON list_contains(kw[1:10], searched)""")
