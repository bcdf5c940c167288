"""Structured Streaming jobs over the page table.

The page stream is a file stream over a landing folder (or a file pattern)
of Parquet page rows.  Progress lives in the query's checkpoint folder, under
the shared work folder, so a restarted job resumes where it stopped.

Sinks are idempotent per micro-batch: each batch writes its rows into its own
``batch_id`` partition with dynamic partition overwrite, so a batch replayed
after a failure replaces its earlier attempt instead of adding to it.  Final
results are read back from those tables with one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.functions import text as tx
from textmill.operators import corpus
from textmill.operators.terms import doc_term_frequency, spread
from textmill.sources.tables import PAGE_SCHEMA

WINDOW_SECONDS = 10


def exact_pattern(path: str) -> str:
    """A glob that matches exactly ``path``.

    File streams read folders; a pattern lets them read one named file too.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def page_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream page rows from ``path`` with the declared page schema."""
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _batch_writer(path: str, transform):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))
    return write


def _run(stream: DataFrame, sink, checkpoint: str, output_mode: str = "append",
         available_now: bool = True, processing_time: str | None = None):
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(sink).option(
        "checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------- term counts

def window_start(ts_col: str = "reg_date", seconds: int = WINDOW_SECONDS):
    """The stored time rounded down to a multiple of ``seconds`` since the epoch."""
    micros = F.unix_micros(F.col(ts_col))
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def batch_term_counts(pages: DataFrame) -> DataFrame:
    """``(seed_no, term, window_start, tf)`` of one batch of usable pages."""
    usable = pages.where(corpus.is_usable() & F.col("reg_date").isNotNull())
    docs = usable.select("seed_no", window_start().alias("window_start"),
                         tx.terms(tx.compose("anchor_text", "page_text", "\n")).alias("terms"))
    number = docs.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    points = doc_term_frequency(docs, ["seed_no", "window_start"]).withColumnRenamed("token", "term")
    return _summed(points, number)


def _summed(points: DataFrame, number: int) -> DataFrame:
    """``number`` points at most, summed per source, term and window in tasks of bounded size."""
    keys = ["seed_no", "term", "window_start"]
    return spread(points, number, *keys).groupBy(*keys).agg(F.sum("tf").cast("bigint").alias("tf"))


def start_term_count_stream(stream: DataFrame, series_path: str, checkpoint: str, **trigger):
    """Count terms per source and 10-second window of each micro-batch and
    append the points to the term series at ``series_path``."""
    return _run(stream, _batch_writer(series_path, batch_term_counts), checkpoint, **trigger)


def term_series_totals(spark: SparkSession, series_path: str) -> DataFrame:
    """Final counts: points of all batches summed per (source, term, window)."""
    pts = spark.read.schema("seed_no bigint, term string, window_start timestamp, tf bigint, batch_id bigint") \
        .parquet(series_path)
    return _summed(pts, pts.count())


# ------------------------------------------------------------ high-water mark

def start_high_water_stream(stream: DataFrame, out_path: str, checkpoint: str, **trigger):
    """Keep each source's largest usable key as streaming state; every batch
    emits the sources whose value changed (update mode)."""
    marks = (stream.where(corpus.is_usable()).groupBy("seed_no")
             .agg(F.max("crawl_no").alias("crawl_no")))
    return _run(marks, _batch_writer(out_path, lambda b: b), checkpoint, output_mode="update", **trigger)


def high_water_marks(spark: SparkSession, out_path: str) -> DataFrame:
    marks = spark.read.schema("seed_no bigint, crawl_no bigint, batch_id bigint").parquet(out_path)
    return marks.groupBy("seed_no").agg(F.max("crawl_no").alias("crawl_no"))


# ---------------------------------------------------------- document stream

def document_rows(pages: DataFrame, start: int = 0) -> DataFrame:
    """Usable pages above key ``start`` as ``(crawl_no, seed_no, reg_date, text)``."""
    return (pages.where(corpus.is_usable() & (F.col("crawl_no") > start))
            .select("crawl_no", "seed_no", "reg_date",
                    tx.compose("anchor_text", "page_text", "\n", null_when_empty=True).alias("text")))


def start_document_stream(stream: DataFrame, out_path: str, checkpoint: str, start: int = 0, **trigger):
    """Deliver each new usable page once; the checkpoint is the cursor."""
    return _run(document_rows(stream, start), _batch_writer(out_path, lambda b: b), checkpoint, **trigger)


def delivered_documents(spark: SparkSession, out_path: str) -> DataFrame:
    docs = spark.read.schema(
        "crawl_no bigint, seed_no bigint, reg_date timestamp, text string, batch_id bigint").parquet(out_path)
    return docs.drop("batch_id")


# ------------------------------------------------- latest version per page

CHANGE_SCHEMA = ("change_no bigint, crawl_no bigint, seed_no bigint, status string, reg_date timestamp, "
                 "upd_date timestamp, anchor_text string, page_text string")
_VERSION = "crawl_no bigint, seed_no bigint, changed_at timestamp, change_no bigint, status string, text string"


def change_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream rows of the table of page changes."""
    return spark.readStream.schema(CHANGE_SCHEMA).parquet(path)


def change_rows(pages: DataFrame) -> DataFrame:
    """Page versions with their change time (update time, else stored time).

    Rows of the page table have no ``change_no``; it becomes the lowest number,
    so a change made at the same time is newer.
    """
    number = F.col("change_no") if "change_no" in pages.columns else F.lit(None).cast("bigint")
    return (pages.withColumn("changed_at", F.coalesce(F.col("upd_date"), F.col("reg_date")))
            .where(F.col("changed_at").isNotNull())
            .select("crawl_no", "seed_no", "changed_at", F.coalesce(number, F.lit(-2 ** 63)).alias("change_no"), "status",
                    tx.compose("anchor_text", "page_text", "\n", null_when_empty=True).alias("text")))


def _latest_versions(versions: DataFrame) -> DataFrame:
    """The newest version of each page: by change time, then change number."""
    fields = [c for c in versions.columns if c != "crawl_no"]
    return (versions.groupBy("crawl_no")
            .agg(F.max_by(F.struct(*fields), F.struct("changed_at", "change_no")).alias("v"))
            .select("crawl_no", "v.*"))


def start_version_stream(stream: DataFrame, out_path: str, checkpoint: str, **trigger):
    """Add each batch's newest version of every page to a version table.

    The table is what is known of each page across restarts; the query itself
    holds no texts in memory.
    """
    return _run(change_rows(stream), _batch_writer(out_path, _latest_versions), checkpoint, **trigger)


def current_usable_versions(spark: SparkSession, out_path: str) -> DataFrame:
    """Each page's newest version, if that one is usable."""
    latest = _latest_versions(spark.read.schema(_VERSION).parquet(out_path))
    return latest.where(corpus.is_usable()).select("crawl_no", "seed_no", "changed_at", "text")
