"""Topics that stay fresh while pages arrive.

Every micro-batch that brings pages moves a clock, the greatest stored time
streamed so far, and refits the topics of the minutes before it.  What the job
has to remember lies in tables under its folder, one partition per batch: the
pages young enough to matter later, the sources met, and the clock with the run
stamp of each refresh.  A batch repeated after a failure reads only what earlier
batches left, so it writes the same partitions again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import corpus
from textmill.sources import snapshots as store
from textmill.sources.tables import PAGE_SCHEMA

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
KEPT_COLUMNS = ("crawl_no", "seed_no", "status", "reg_date", "anchor_text", "page_text")
CLOCK = "as_of_us long, grp_ts long, batch_id long"
REPORT = "as_of timestamp, pages long, status string, topics array<string>, seed_no long, grp_ts long"


class RefreshState:
    """The tables that a topic refresh keeps under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        pages = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PAGE_SCHEMA if f.name in KEPT_COLUMNS)
        self.schemas = {"pages": f"{pages}, batch_id long", "sources": "seed_no long, batch_id long", "clock": CLOCK}
        for name, schema in self.schemas.items():
            spark.createDataFrame([], schema).write.mode("ignore").partitionBy("batch_id").parquet(f"{path}/{name}")

    def before(self, name: str, batch_id: int) -> DataFrame:
        """What batches up to and without ``batch_id`` left in a table."""
        return self.spark.read.schema(self.schemas[name]).parquet(f"{self.path}/{name}").where(F.col("batch_id") < batch_id)

    def keep(self, name: str, rows: DataFrame, batch_id: int) -> None:
        store.append_snapshot(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{self.path}/{name}", ("batch_id",))

    def advance(self, batch: DataFrame, batch_id: int, lookback_min: int) -> tuple[dt.datetime | None, int] | None:
        """Take in the pages of a batch; gives the clock and the run stamp, or None if the batch is empty.

        The clock never runs backwards, and late pages that leave it where it is
        still get a run stamp of their own.
        """
        rows, newest = batch.agg(F.count(F.lit(1)), F.max(F.unix_micros("reg_date"))).first()
        if not rows:
            return None
        earlier = self.before("clock", batch_id).agg(F.max("as_of_us"), F.max("grp_ts")).first()
        clock = max((t for t in (newest, earlier[0]) if t is not None), default=None)
        stamp = max((clock or 0) // 1000, (earlier[1] or 0) + 1)
        self.keep("clock", self.spark.createDataFrame([(clock, stamp)], "as_of_us long, grp_ts long"), batch_id)
        self.keep("sources", batch.select("seed_no").distinct(), batch_id)
        # Older pages can never come back into the look-back.
        oldest = (clock or 0) - lookback_min * 60_000_000
        self.keep("pages", batch.select(*KEPT_COLUMNS).where(F.unix_micros("reg_date") > oldest), batch_id)
        return None if clock is None else EPOCH + dt.timedelta(microseconds=clock), stamp


def refresh_report(pages: DataFrame, topics: DataFrame, as_of: dt.datetime | None, lookback_min: int,
                   grp_ts: int) -> DataFrame:
    """One row per source of ``pages``: its usable pages in the look-back, and its topics if any were fitted."""
    after = F.lit(as_of - dt.timedelta(minutes=lookback_min)) if as_of else F.lit(None).cast("timestamp")
    used = corpus.is_usable() & corpus.has_body() & (F.col("reg_date") > after)
    counts = pages.groupBy("seed_no").agg(F.count_if(used).alias("pages"))
    best_first = F.sort_array(F.collect_list(F.struct(-F.col("score"), "term")))
    lists = (topics.groupBy("seed_no", "topic_no").agg(F.array_join(best_first["term"], "|").alias("terms"))
             .groupBy("seed_no").agg(F.sort_array(F.collect_list(F.struct("topic_no", "terms")))["terms"].alias("topics")))
    return (counts.join(lists, "seed_no", "left")
            .select(F.lit(as_of).cast("timestamp").alias("as_of"), "pages",
                    F.when(F.col("topics").isNull(), "skipped").otherwise("fitted").alias("status"), "topics", "seed_no",
                    F.lit(grp_ts).cast("long").alias("grp_ts")))


def start_topic_refresh(stream: DataFrame, out_dir: str, checkpoint: str,
                        fit: Callable[[SparkSession, DataFrame, dt.datetime, int], DataFrame],
                        lookback_min: int = 600, processing_time: str | None = None):
    """Refresh topics whenever pages arrive on ``stream``; gives the running query.

    ``fit(spark, pages, as_of, grp_ts)`` runs the models on the pages of the
    look-back under one run stamp and returns the new topics.  ``pages`` also has
    a row without any text for each source met so far.  A report of each refresh
    is added under ``out_dir``.  Without ``processing_time`` the query ends when
    all pages at hand are done.
    """
    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = RefreshState(spark, f"{out_dir}/state")
        moved = state.advance(batch, batch_id, lookback_min)
        if moved is None:
            return
        as_of, stamp = moved
        sources = state.before("sources", batch_id + 1).select("seed_no").distinct()
        pages = state.before("pages", batch_id + 1).drop("batch_id").unionByName(sources, allowMissingColumns=True)
        nothing = spark.createDataFrame([], "seed_no long, topic_no int, term string, score double")
        topics = fit(spark, pages, as_of, stamp) if as_of else nothing
        store.append_snapshot(refresh_report(pages, topics, as_of, lookback_min, stamp), f"{out_dir}/report", ("grp_ts",))

    writer = stream.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def latest_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The report of the newest refresh."""
    reports = spark.read.schema(REPORT).parquet(f"{out_dir}/report")
    newest = reports.agg(F.max("grp_ts").alias("grp_ts"))
    return reports.join(F.broadcast(newest), "grp_ts").select("seed_no", "as_of", "pages", "status", "topics")
