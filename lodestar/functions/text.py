"""Tokenizers and term extraction as column expressions over whole texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters at or below U+0020 at either end of a piece (what a JVM trim removes).
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"
# A maximal run of Han characters, or a maximal run of other letters.
_LETTER_RUN = r"[\p{IsHan}&&\p{L}]+|[\p{L}&&[^\p{IsHan}]]+"


def space_tokens(value: Column) -> Column:
    """Right-trim spaces, then cut at every single space; empty tokens stay (array<string>)."""
    return F.split(F.rtrim(value), " ", -1)


def clean_tokens(value: Column) -> Column:
    """Cut at single spaces, strip control/space characters at the ends of each piece, delete
    tabs, spaces and dots inside it, and drop pieces that end up empty."""
    pieces = F.split(value, " ", -1)
    cleaned = F.transform(pieces, lambda p: F.translate(F.regexp_replace(p, _EDGE_CONTROL, ""), "\t .", ""))
    return F.filter(cleaned, lambda p: p != F.lit(""))


def alpha_tokens(value: Column) -> Column:
    """Every maximal run of ASCII a-z in the lower-cased text."""
    return F.regexp_extract_all(F.lower(value), F.lit("[a-z]+"), 0)


def whitespace_tokens(value: Column) -> Column:
    """Lower-cased text cut at whitespace runs, without empty tokens."""
    return F.filter(F.split(F.lower(value), r"\s+", -1), lambda t: t != F.lit(""))


def letter_terms(value: Column) -> Column:
    """Terms of a text: lower-cased letter runs; Han runs become overlapping bigrams.

    A run mixing Han and other letters is split at the script change; a single Han character is
    a term by itself. Order and repeats are kept.
    """
    runs = F.regexp_extract_all(F.lower(value), F.lit(_LETTER_RUN), 0)

    def expand(run: Column) -> Column:
        n = F.length(run)
        bigrams = F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.substr(run, i, F.lit(2)))
        return F.when(run.rlike(r"^\p{IsHan}{2,}$"), bigrams).otherwise(F.array(run))

    return F.coalesce(F.flatten(F.transform(runs, expand)), F.array().cast("array<string>"))


def split_fields(value: Column, sep: str, names: list[str]) -> list[Column]:
    """Fields of a line cut at a literal separator, named in order; missing fields are null."""
    parts = F.split(value, _quote(sep), -1)
    return [F.get(parts, i).alias(name) for i, name in enumerate(names)]


def _quote(literal: str) -> str:
    """A regular expression matching ``literal`` exactly."""
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in literal)
