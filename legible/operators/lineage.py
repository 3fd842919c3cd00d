"""Cutting lineage without computing a plan twice.

An eager ``checkpoint()`` runs one job to compute the rows and, unless the
rows are persisted, a second one to write them to the checkpoint folder.
``materialize`` persists first, checkpoints (one computation, written to the
shared checkpoint folder, so a lost executor re-reads files instead of
recomputing the history), then releases the cache.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
