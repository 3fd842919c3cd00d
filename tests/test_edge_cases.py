"""Cases that look harmless and once were wrong: long chains, odd names, trailing markup, tables in parts."""

from __future__ import annotations

from pyspark.sql import functions as F

from legible.functions import paths
from legible.operators import copies, rdf, volumes
from legible.sources import files
from legible.streaming import jobs


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(200).select("id", F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    nodes = spark.range(203).select("id")
    labels = {r.id: r.label for r in copies.connected_components(nodes, chain.select("src", "dst")).collect()}
    assert labels == {i: 0 if i <= 200 else i for i in range(203)}


def test_digits_before_a_newline_are_no_id(spark):
    df = spark.createDataFrame([("12.txt",), ("12\n.txt",)], "name string")
    assert [r.id for r in df.select(paths.candidate_id("name").alias("id")).collect()] == [12, None]


def test_plus_in_a_file_name(spark, scratch):
    for name in ("12+a.txt", "12 b.txt"):
        with open(f"{scratch}/{name}", "w") as f:
            f.write("text")
    assert sorted(r.path for r in files.read_whole_texts(spark, scratch).collect()) == ["./12 b.txt", "./12+a.txt"]


def test_markup_after_the_root_is_malformed(spark, small):
    good = rdf.parse_records(spark.read.parquet(f"{small}/rdf_files.parquet")).filter("well_formed").select("path").limit(1)
    record = spark.read.parquet(f"{small}/rdf_files.parquet").join(good, "path")
    ends = {"": True, " \n<!-- a -->\n": True, "junk": False, "<a>": False, "<a/>": False}
    ends |= {"junk</rdf:RDF>": False, "</rdf:RDF>": False, "<!-- </rdf:RDF> --> <?x </rdf:RDF>?>": True}
    for tail, fine in ends.items():
        row = rdf.parse_records(record.withColumn("xml", F.concat("xml", F.lit(tail)))).first()
        assert row.well_formed == fine, tail


def test_streams_read_tables_in_parts(spark, small, scratch):
    listing = spark.read.parquet(f"{small}/mirror_listing.parquet")
    listing.repartition(3).write.parquet(f"{scratch}/mirror_listing.parquet")
    stream = jobs.table_stream(spark, scratch, "mirror_listing")
    query = stream.writeStream.format("memory").queryName("parts").trigger(availableNow=True)
    jobs.run_until_done(query.option("checkpointLocation", f"{scratch}/progress").start())
    assert spark.table("parts").count() == listing.count()


def test_a_volume_with_more_digits_than_a_number_holds(spark):
    stem = "7" * 25
    listing = spark.createDataFrame([(f"./data/books/7/{stem}/{stem}-1.txt",)], "path string")
    assert [row.work_id for row in volumes.volume_members(listing).collect()] == [None]
