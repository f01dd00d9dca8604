"""Readers, delimited export and versioned catalog storage."""

import pytest
from pyspark.sql import types as T

from harvestkit.schemas import RESPONSES
from harvestkit.sources.catalog_io import export_delimited, latest_version, read_delimited, write_tables
from harvestkit.sources.responses import read_responses
from harvestkit.sources.tables import SchemaMismatch, read_parquet


def test_read_with_schema_rejects_missing_and_mistyped(spark, sf001, scratch_dir):
    good = read_responses(spark, f"{sf001}/responses.parquet")
    assert good.schema == RESPONSES
    good.drop("listing_key").write.parquet(f"{scratch_dir}/missing")
    with pytest.raises(SchemaMismatch):
        read_parquet(spark, f"{scratch_dir}/missing", RESPONSES)
    good.withColumn("status", good["status"].cast("string")).write.parquet(f"{scratch_dir}/mistyped")
    with pytest.raises(SchemaMismatch):
        read_parquet(spark, f"{scratch_dir}/mistyped", RESPONSES)


def test_delimited_round_trip_keeps_nulls_and_odd_text(spark, scratch_dir):
    # Made-up titles with the characters that break naive CSV writers.
    rows = [(1, ""), (2, None), (3, '  padded "quoted", text  '), (4, "line\nbreak\r\nand\ttab"), (5, "\\N-like"), (6, "\\N"), (7, "\\\\N"), (8, "\\")]
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("title", T.StringType())])
    df = spark.createDataFrame(rows, schema).orderBy("id")
    export_delimited(df, f"{scratch_dir}/sheet")
    back = read_delimited(spark, f"{scratch_dir}/sheet", schema).orderBy("id").collect()
    assert [tuple(r) for r in back] == rows


def test_delimited_rows_come_back_in_order(spark, scratch_dir):
    # Part files of very different sizes, which Spark would read largest first.
    rows = spark.range(3000).selectExpr("id", "repeat('x', cast(id as int)) as title").repartitionByRange(7, "id")
    export_delimited(rows.sortWithinPartitions("id"), f"{scratch_dir}/sheet")
    back = read_delimited(spark, f"{scratch_dir}/sheet", rows.schema).collect()
    assert [r["id"] for r in back] == list(range(3000))


def test_versions_publish_atomically(spark, scratch_dir):
    root = f"{scratch_dir}/catalog"
    first = write_tables({"t": spark.range(3)}, root)
    assert latest_version(spark, root) == first
    # A folder written without a log entry (a run that stopped) is ignored.
    spark.range(5).write.parquet(f"{root}/v99999999999999-deadbeef/t")
    second = write_tables({"t": spark.range(7)}, root)
    assert latest_version(spark, root) == second
    assert spark.read.parquet(f"{latest_version(spark, root)}/t").count() == 7


def test_responses_read_from_json_lines(spark, sf001, scratch_dir):
    parquet = read_responses(spark, f"{sf001}/responses.parquet")
    # Spark's JSON writer keeps milliseconds unless told otherwise.
    parquet.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(f"{scratch_dir}/responses_json")
    back = read_responses(spark, f"{scratch_dir}/responses_json", fmt="json")
    assert back.schema == RESPONSES
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, parquet.collect()))
