"""Streams that follow single requests: waits for file listings, and retries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestkit.sources.adapters import needed_listings
from harvestkit.sources.responses import triage_responses
from harvestkit.streaming.common import run_available, write_batch

REQUEST = ["kind", "repository_name", "query_string", "page", "listing_key"]
TRIES_PER_ROUND = 3


def _log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(path).drop("batch_id")


# -- waits for file listings ---------------------------------------------------

NEEDED = "response_seq bigint, hit_pos int, repository_name string, listing_key string, fetched_at timestamp_ntz"
LISTED = "repository_name string, listing_key string, listed_at timestamp_ntz"


def listing_delays_stream(responses: DataFrame, store: str, checkpoint: str) -> None:
    """Log the hits that need a file listing and the times at which listings came.

    Each micro-batch is parsed once and adds its hits and, per listing, its
    earliest usable response.  A batch that is replayed after a stop replaces
    only its own part of the log.  No row is too late to count.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        needed = needed_listings(batch, "response_seq", "hit_pos", "fetched_at")
        write_batch(needed, batch_id, f"{store}/needed")
        ok = batch.filter((F.col("kind") == "listing") & (F.col("outcome") == "ok"))
        listed = ok.groupBy("repository_name", "listing_key").agg(F.min("fetched_at").alias("listed_at"))
        write_batch(listed, batch_id, f"{store}/listed")
        batch.unpersist()

    run_available(triage_responses(responses).writeStream.foreachBatch(sink), checkpoint)


def _second_of_day(time: str) -> Column:
    """Seconds since midnight, with fractions, free of the session's time zone."""
    return F.hour(time) * 3600 + F.minute(time) * 60 + F.extract(F.lit("SECOND"), F.col(time))


def listing_delays(spark: SparkSession, store: str) -> DataFrame:
    """Each logged hit with its listing's first arrival and the seconds between.

    The wait is zero for a listing older than the hit, null while there is none.
    """
    key = ["repository_name", "listing_key"]
    listed = _log(spark, f"{store}/listed", LISTED).groupBy(*key).agg(F.min("listed_at").alias("listed_at"))
    days = F.date_diff("listed_at", "fetched_at").cast("long")
    seconds = (days * 86400 + _second_of_day("listed_at") - _second_of_day("fetched_at")).cast("double")
    wait = F.when(F.col("listed_at").isNotNull(), F.greatest(seconds, F.lit(0.0)))
    return _log(spark, f"{store}/needed", NEEDED).join(listed, key, "left").select(
        "response_seq", "hit_pos", *key, "listed_at", wait.alias("wait_seconds")
    )


# -- retries ---------------------------------------------------------------------

TRIED = (
    "kind string, repository_name string, query_string string, page int, listing_key string,"
    " fetched_at timestamp_ntz, response_seq bigint, status int"
)
DUE = "response_seq bigint, try_no int, due_at timestamp_ntz"


def _tries(responses: DataFrame) -> DataFrame:
    """The request behind each response; listings without a key belong to none."""
    search, listing = F.col("kind") == "search", F.col("kind") == "listing"
    return responses.filter(search | (listing & (F.col("listing_key") != ""))).select(
        "kind",
        "repository_name",
        F.when(search, F.col("query_string")).alias("query_string"),
        F.when(search, F.col("page")).alias("page"),
        F.when(listing, F.col("listing_key")).alias("listing_key"),
        "fetched_at",
        "response_seq",
        "status",
    )


def _due_at(failed_at: Column, status: Column, try_no: Column) -> Column:
    """A minute later if the site asked to wait, else one second, then two; null after the last try."""
    wait = F.when(status == 429, 60).otherwise(try_no)
    return F.when(try_no < TRIES_PER_ROUND, failed_at + F.make_dt_interval(secs=wait.cast("decimal(18,6)")))


def retry_schedule(tries: DataFrame) -> DataFrame:
    """(response_seq, try_no, due_at, next_seq) per failed try of each request.

    A try fails without an answer or if the site limits the rate.  Successive
    failures count 1, 2, 3 and then from 1 again; any other response also starts anew.
    """
    failed = F.col("status").isNull() | (F.col("status") == 429)
    order = Window.partitionBy(*REQUEST).orderBy("fetched_at", "response_seq")
    rows = tries.select("*", failed.alias("failed"), F.lead("response_seq").over(order).alias("next_seq"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("answers", F.count_if(~F.col("failed")).over(so_far)).filter("failed")
    nth = F.row_number().over(Window.partitionBy(*REQUEST, "answers").orderBy("fetched_at", "response_seq"))
    rows = rows.withColumn("try_no", ((nth - 1) % TRIES_PER_ROUND + 1).cast("int"))
    due = _due_at(F.col("fetched_at"), F.col("status"), F.col("try_no"))
    return rows.select("response_seq", "try_no", due.alias("due_at"), "next_seq")


def retry_schedule_stream(responses: DataFrame, store: str, checkpoint: str) -> None:
    """Log every request's tries, and hand over retries as they fall due.

    A retry falls due when the newest response is as late as its due time and
    its request has had no further response.  ``store/due`` gets it once: a batch
    leaves out what earlier batches handed over, and a replayed batch replaces its
    own part.  Each batch reads the log of tries, which holds no response bodies.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(_tries(batch), batch_id, f"{store}/tries")
        tries = _log(spark, f"{store}/tries", TRIED)
        now = tries.agg(F.max("fetched_at")).first()[0]
        due = retry_schedule(tries).filter(F.col("next_seq").isNull() & (F.col("due_at") <= F.lit(str(now)).cast("timestamp_ntz"))).drop("next_seq")
        if batch_id:
            handed = spark.read.schema(f"{DUE}, batch_id bigint").parquet(f"{store}/due").filter(F.col("batch_id") < batch_id)
            due = due.join(handed.select("response_seq"), "response_seq", "left_anti")
        write_batch(due, batch_id, f"{store}/due")

    run_available(responses.writeStream.foreachBatch(sink), checkpoint)


def retry_schedule_result(spark: SparkSession, store: str) -> DataFrame:
    """The schedule of all failed tries logged so far."""
    return retry_schedule(_log(spark, f"{store}/tries", TRIED))
