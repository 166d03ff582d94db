import os

import pytest
from pyspark.sql import functions as F

from lodestar.functions import text
from lodestar.plans import documents as jobs
from lodestar.sources.files import crawl_documents
from tests.oracle import assert_same

NAMES = ["messages_to_doc_index", "term_lookup", "delete_by_term", "document_crawl", "prepare_terms",
         "vocabulary_tfidf", "document_keywords"]


@pytest.mark.parametrize("name", NAMES)
def test_against_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, getattr(jobs, name.upper() + "_SQL"))


def test_lookup_and_delete_partition_the_index(spark, sf001):
    index = jobs.messages_to_doc_index(spark, sf001).select("doc_id", "word", "event_ms")
    both = jobs.term_lookup(spark, sf001).unionByName(jobs.delete_by_term(spark, sf001))
    assert both.exceptAll(index).count() == 0 and index.exceptAll(both).count() == 0


def test_letter_terms(spark):
    df = spark.createDataFrame([("Hello, 世界和平 x漢y",), ("",), ("中",)], "t string")
    got = [r[0] for r in df.select(text.letter_terms(F.col("t"))).collect()]
    assert got[0] == ["hello", "世界", "界和", "和平", "x", "漢", "y"]
    assert got[1] == [] and got[2] == ["中"]


def test_crawl_a_real_tree(spark, scratch):
    root = os.path.join(scratch, "share")
    files = {"a/readme.md": "x\r\ny", "a/b/cmd_run.txt": "", "b c/md notes é.txt": "z", "a/x.MD": "no", "_hidden.md": "no", "c/notes.txt": "no"}
    for rel, body in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
    got = {r.file_name: r.document for r in crawl_documents(spark, root).collect()}
    assert got == {"readme.md": "x\r\ny", "cmd_run.txt": "", "md notes é.txt": "z"}
