"""URL filters: host and path rules, and boosted trees on how a URL is written.

Rules decide what they fit. The other URLs are judged by gradient-boosted trees
over lexical features: lengths, depth, share of digits, entropy, number of
parameters, and how often URLs with the same host suffix were blocked among the
labelled ones. Everything runs as DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Training:
    """``sample`` bounds the labelled URLs that trees are fitted on; a suffix needs ``least_urls`` of them to count."""

    sample: int = 50_000
    least_urls: int = 20
    trees: int = 10
    depth: int = 3
    seed: int = 5


def host(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; empty if the URL has none or is null."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """The path up to ``?`` or ``#``; empty if the URL has none or is null."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``struct<name, verdict>`` of the longest rule that fits, else null. For lists of up to some hundred rules."""
    found = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda rule: len(rule.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Bits per character of a text; 0 for an empty one."""
    size = F.length(text)
    share = lambda letter: (size - F.length(F.replace(text, letter, F.lit("")))) / size
    letters = F.array_distinct(F.filter(F.split(text, ""), lambda letter: letter != ""))
    return F.aggregate(letters, F.lit(0.0), lambda total, letter: total - share(letter) * F.log2(share(letter)))


def features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    url = F.coalesce(url, F.lit(""))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    size = F.greatest(F.length(url), F.lit(1))
    return {
        "url_length": F.length(url).cast("double"),
        "host_length": F.length(host).cast("double"),
        "host_labels": count(host, r"\."),
        "path_length": F.length(path).cast("double"),
        "path_depth": count(path, "/"),
        "digit_ratio": count(url, "[0-9]") / size,
        "mark_ratio": count(url, "[^A-Za-z0-9]") / size,
        "parameters": count(url, r"[?&][^=&#]+="),
        "has_fragment": url.contains("#").cast("double"),
        "secure": url.startswith("https://").cast("double"),
        "entropy": entropy(url),
    }


def suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def block_probability(urls: DataFrame, labelled: DataFrame, how: Training = Training()) -> DataFrame:
    """Add ``block_score`` (0 to 1) to ``urls``, learned from ``labelled``.

    Both have ``url, host, path``; ``labelled`` also ``label``, 1 for URLs to
    block. Without labels of both kinds every URL gets their mean, or 0.
    """
    totals = labelled.agg(F.count("label").alias("n"), F.avg("label").alias("mean")).first()
    mean = float(totals["mean"] or 0.0)
    if not 0.0 < mean < 1.0:
        return urls.withColumn("block_score", F.lit(mean))
    part = -(-totals["n"] // how.sample)
    sample = labelled.filter(F.pmod(F.xxhash64(F.lit("sample"), "url"), F.lit(part)) == 0)
    # At most sample / least_urls suffixes, so this table is always small.
    blocked = (
        sample.groupBy(suffix(F.col("host")).alias("suffix"))
        .agg(F.count("label").alias("n"), F.avg("label").alias("suffix_blocked"))
        .filter(F.col("n") >= how.least_urls)
        .select("suffix", "suffix_blocked")
    )
    names = list(features(F.col("url"), F.col("host"), F.col("path")))
    assembler = VectorAssembler(inputCols=[*names, "suffix_blocked"], outputCol="features")

    def described(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("suffix", suffix(F.col("host"))).join(F.broadcast(blocked), "suffix", "left")
        rows = rows.fillna(mean, ["suffix_blocked"])
        return assembler.transform(rows.withColumns(features(F.col("url"), F.col("host"), F.col("path"))))

    trees = GBTClassifier(maxIter=how.trees, maxDepth=how.depth, seed=how.seed, labelCol="label")
    model = trees.fit(described(sample.withColumn("label", F.col("label").cast("double"))).select("features", "label"))
    scored = model.transform(described(urls))
    return scored.select(*urls.columns, vector_to_array("probability")[1].alias("block_score"))


def judge(pages: DataFrame, rules: Sequence[Rule], how: Training = Training()) -> DataFrame:
    """Judge the ``url`` of every row: adds ``host, path, rule, verdict, block_score``.

    URLs that a rule fits are the labelled ones, from which the trees learn to
    judge the rest. Columns of these names in ``pages`` are replaced.
    """
    added = ["host", "path", "rule", "verdict", "block_score"]
    pages = pages.drop(*added)
    parts = pages.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    ruled = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    labelled = ruled.filter("rule is not null").select(
        "url", "host", "path", (F.col("rule.verdict") == "block").cast("int").alias("label")
    )
    # Learn from the URL's own columns only; the page's others pass through in one struct.
    rows = ruled.select("url", "host", "path", F.struct(*pages.columns).alias("page"), "rule")
    scored = block_probability(rows, labelled, how)
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select(
        "page.*",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce(F.col("rule.verdict"), learned).alias("verdict"),
        "block_score",
    )
