"""A stored table with one row for each key, brought up to date in place.

Rows lie in folders by a hash of their key. An update rewrites only the folders
whose rows change, by Spark's dynamic partition overwrite; the others are not
even read. So a weekly run costs what the week changed, not what the table holds.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legible.operators.lineage import materialize

BUCKET = "key_bucket"


class KeyedTable:
    """A Parquet table at ``path``, keyed by ``key``, in at most ``buckets`` folders.

    ``buckets`` is fixed by the first update. A run that stops half-way leaves a table that the same update completes.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, buckets: int = 64):
        self.spark, self.path, self.key, self.buckets = spark, path, key, buckets
        self.schema = f"{schema}, {BUCKET} int"

    def _stored(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        return self._stored().drop(BUCKET)

    def update(self, changed: DataFrame, removed: DataFrame | None = None) -> DataFrame:
        """Put in the rows of ``changed`` (one for each key), take out the keys of ``removed``; returns the table.

        Both may read this table.
        """
        bucket = F.pmod(F.hash(self.key), F.lit(self.buckets)).alias(BUCKET)
        stored = self._stored()
        fresh = materialize(changed.select(*stored.drop(BUCKET).columns, bucket))
        keys = fresh.select(self.key, BUCKET)
        if removed is not None:
            keys = keys.union(removed.select(self.key, bucket))
        keys = materialize(keys.distinct())
        touched = [row[0] for row in keys.select(BUCKET).distinct().collect()]
        if not touched:
            return self.read()
        old = stored.filter(F.col(BUCKET).isin(touched)).join(keys.select(self.key), self.key, "left_anti")
        new = materialize(old.select(stored.columns).unionByName(fresh))
        mode = "dynamic"
        if new.select(BUCKET).distinct().count() < len(touched):
            # A folder without rows is not overwritten, so it goes only with the whole table.
            new = materialize(new.unionByName(stored.filter(~F.col(BUCKET).isin(touched))))
            mode = "static"
        new.repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(BUCKET).parquet(self.path)
        return self.read()

    def become(self, rows: DataFrame) -> DataFrame:
        """Make the table equal to ``rows`` by an update of those that differ."""
        rows = materialize(rows)
        stored = self.read().select(rows.columns)
        return self.update(rows.exceptAll(stored), stored.select(self.key).join(rows.select(self.key), self.key, "left_anti"))
