"""Physical-plan properties the scoring job relies on at scale."""

from __future__ import annotations

from legible.plans import texts


def _executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_texts_are_scored_where_they_are_read(spark, small):
    plan = _executed(texts.score_texts(spark, small))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan
    assert "Aggregate" not in plan
    # Only a table with fewer parts than there are cores is dealt out first.
    assert plan.count("Exchange RoundRobinPartitioning") == plan.count("Exchange") <= 1


def test_counts_prune_columns(spark, small):
    df = texts.word_counts(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<path:string,value:string>" in plan
