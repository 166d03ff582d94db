"""Change-log application: the last change per key wins and deletes remove the row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.sequences import next_value

#: Commits whose changes are sorted together.
COMMITS = 1_000_000


def latest_changes(changes: DataFrame, keys: list[str], seq: str) -> DataFrame:
    """The change with the greatest ``seq`` per key, delete markers included.

    ``max_by`` aggregates partially before the shuffle, so a key with very many changes does not
    load one task with all of them.
    """
    cols = [c for c in changes.columns]
    best = changes.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(seq)).alias("__c"))
    return best.select("__c.*")


def apply_changes(target: DataFrame | None, changes: DataFrame, keys: list[str], seq: str, op: str = "op",
                  delete_value: str = "delete") -> DataFrame:
    """New state of a table kept with delete markers: per key, the newest of the current state and
    the incoming changes. A late change older than a kept delete marker cannot revive the row."""
    merged = changes if target is None else target.select(*changes.columns).unionByName(changes)
    return latest_changes(merged, keys, seq)


def current_rows(state: DataFrame, op: str = "op", delete_value: str = "delete") -> DataFrame:
    """The live rows of a state with delete markers."""
    return state.where(F.col(op) != delete_value)


def row_versions(changes: DataFrame, keys: list[str], seq: str, at: str, op: str = "op",
                 delete_value: str = "delete") -> DataFrame:
    """Every version a row has had: each change but deletes, valid from its time ``at`` (``valid_from``) until
    that of the key's next change (``valid_to``), null for a row that still stands. ``changes`` has each once."""
    ended = next_value(changes, keys, seq, F.floor(F.col(seq) / COMMITS), at, "valid_to")
    return ended.where(F.col(op) != delete_value).withColumn("valid_from", F.col(at))
