"""Word extraction and counting over text records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions import text


def explode_tokens(df: DataFrame, tokens: Column, keep: list[str], word: str = "word",
                   pos: str = "pos") -> DataFrame:
    """One row per token with its 0-based position."""
    return df.select(*keep, F.posexplode(tokens).alias(pos, word)).withColumn(pos, F.col(pos).cast("int"))


TOKENIZERS = {
    "space": text.space_tokens,
    "clean": text.clean_tokens,
    "alpha": text.alpha_tokens,
}


def explode_words(df: DataFrame, col: str = "value", mode: str = "space", keep: list[str] | None = None) -> DataFrame:
    """Tokens of ``col`` by mode: ``space`` (empties kept), ``clean`` or ``alpha``."""
    keep = keep if keep is not None else [c for c in df.columns if c != col]
    return explode_tokens(df.where(F.col(col).isNotNull()), TOKENIZERS[mode](F.col(col)), keep)


def word_count(words: DataFrame, by: list[str] | None = None, word: str = "word") -> DataFrame:
    """Occurrences per word (and per ``by`` columns); partial counts combine before the shuffle."""
    return words.groupBy(*(by or []), word).agg(F.count(F.lit(1)).alias("num"))


def rank_in_window(counts: DataFrame, window_cols: list[str]) -> DataFrame:
    """1-based rank within each window by count descending, then word ascending."""
    w = Window.partitionBy(*window_cols).orderBy(F.col("num").desc(), F.col("word").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))
