import contextlib
import io

import pytest

from lodestar.plans import  messaging


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_topic_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(messaging.word_tokens_space(spark, sf0001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,lines)" in plan or "In(topic, [lines])" in plan
