"""Stored HTTP responses: reading, triage and the latest file listings.

A response body is parsed once into a VARIANT column (``doc``); everything
downstream reads JSON paths from it.  VARIANT tells a missing key (SQL NULL)
from an explicit JSON null (a variant null) and keeps each value's own type,
which the dialect adapters need for their per-field defaults.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestkit.functions.text import is_bot_challenge
from harvestkit.operators.joins import spread_small_input
from harvestkit.schemas import RESPONSES
from harvestkit.session import ensure_variant_settings
from harvestkit.sources.tables import read_parquet

OUTCOMES = ("ok", "http_error", "bot_challenge", "bad_json")

def read_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan stored responses with their declared schema ('parquet' or 'json')."""
    if fmt == "parquet":
        return read_parquet(spark, path, RESPONSES)
    if fmt == "json":
        return spark.read.schema(RESPONSES).option("mode", "FAILFAST").json(path)
    raise ValueError(f"unsupported format {fmt!r}")


def parsed_body(body: Column | str = "body") -> Column:
    """The body as VARIANT; NULL when it is not exactly one JSON value."""
    b = F.col(body) if isinstance(body, str) else body
    # The parser stops after the first value.  As the first of two elements of an
    # array, a body with anything after its value does not leave the mark second.
    mark = uuid.uuid4().hex
    pair = F.try_parse_json(F.concat(F.lit("["), b, F.lit(f',"{mark}"]')))
    single = F.try_variant_get(pair, "$[1]", "string") == mark
    return F.when(single & F.try_variant_get(pair, "$[2]", "variant").isNull(), F.variant_get(pair, "$[0]", "variant"))


def outcome(status: Column, body: Column, doc: Column) -> Column:
    """Triage label, first match wins: http_error, ok, bot_challenge, bad_json."""
    return (
        F.when(status.isNull() | (status != 200), "http_error")
        .when(doc.isNotNull(), "ok")
        .when(is_bot_challenge(body), "bot_challenge")
        .otherwise("bad_json")
    )


def triage_responses(responses: DataFrame) -> DataFrame:
    """Add ``doc`` (parsed body) and ``outcome`` to every response.

    Repeated JSON keys keep their last value, as in Python's json module.
    """
    ensure_variant_settings(responses.sparkSession)
    return spread_small_input(responses).withColumn("doc", parsed_body("body")).withColumn(
        "outcome", outcome(F.col("status"), F.col("body"), F.col("doc"))
    )


def response_triage(responses: DataFrame) -> DataFrame:
    """(response_seq, outcome) of every response."""
    return triage_responses(responses).select("response_seq", "outcome")


def quarantine(triaged: DataFrame) -> DataFrame:
    """Responses that are not usable, with their outcome, for inspection."""
    return triaged.filter(F.col("outcome") != "ok").drop("doc")


def response_outcome_rates(responses: DataFrame) -> DataFrame:
    """Responses per (repository, kind, outcome) and their share of the
    (repository, kind) total."""
    from pyspark.sql import Window

    counts = (
        triage_responses(responses)
        .groupBy("repository_name", "kind", "outcome")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("repository_name", "kind")))


def latest_listings(triaged: DataFrame) -> DataFrame:
    """The newest ok listing per (repository_name, listing_key).

    Newest is the greatest fetched_at, ties to the greater response_seq.  The
    choice is an aggregate (max of a struct), so it combines map-side even when
    one key was listed many times.
    """
    ok = triaged.filter((F.col("kind") == "listing") & (F.col("outcome") == "ok"))
    return (
        ok.groupBy("repository_name", "listing_key")
        .agg(F.max(F.struct("fetched_at", "response_seq", "body")).alias("l"))
        .select("repository_name", "listing_key", "l.response_seq", "l.fetched_at", "l.body")
    )
