"""Web archives (WARC): write pages as records and read them back in parallel.

Readers cannot trust the line that opens a record, since a payload may hold it
too.  Tasks therefore report every place where it stands together with the
place where that record would end; only the chain of records that starts at the
beginning of a file is real, and pointer jumping finds it in few rounds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.llm.frames import checkpointed

MAGIC = "WARC/1.0\r\n"
BLANK_LINE = "\r\n\r\n"
#: Up to this many chunks are broadcast when payloads have to be put together again.
BROADCAST_CHUNKS = 100_000


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32: five hexadecimal digits make four characters."""
    hexed = F.sha1(F.encode(payload, "UTF-8"))
    parts = [F.lpad(F.conv(F.substring(hexed, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, records_per_file: int = 5_000,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to compressed archives.

    Of pages with the same payload of at least ``min_revisit_bytes``, the one
    with the largest id is a response and the others are revisits, which hold
    headers only.  A null html is an empty payload; a null url stays empty; a
    page without an id is always a response.  Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"),
                        payload_digest(payload).alias("digest"), F.octet_length(payload).cast("long").alias("size"))
    first = (rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest", "size")
             .agg(F.max("page_id").alias("first")))
    revisit = F.coalesce(F.col("page_id") < F.col("first"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size"), F.lit(BLANK_LINE))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name("page_id"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), name("first"), F.lit(
            "\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"))).otherwise(""),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20"),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size")), F.lit(BLANK_LINE),
        http, F.when(revisit, "").otherwise(F.col("payload")))
    (rows.join(first, ["digest", "size"], "left").select(record.alias("record")).write
     .option("lineSep", BLANK_LINE).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def chained(candidates: DataFrame) -> DataFrame:
    """The candidates that a reader starting at the head of their file arrives at.

    ``candidates`` has ``file``, ``offset`` and ``successor``.  In each round
    every record points twice as far ahead, and the records reached so far mark
    those they point to: n records take log2(n) rounds.
    """
    state = checkpointed(candidates.select("file", "offset", F.col("successor").alias("jump"),
                                           (F.col("offset") == 0).alias("reached")))
    while not state.where("reached and jump is not null").isEmpty():
        marked = (state.where("reached and jump is not null")
                  .select("file", F.col("jump").alias("offset"), F.lit(True).alias("marked")).distinct())
        ahead = state.select("file", F.col("offset").alias("jump"), F.col("jump").alias("further"))
        state = checkpointed(
            state.join(marked, ["file", "offset"], "left").join(ahead, ["file", "jump"], "left")
            .select("file", "offset", F.col("further").alias("jump"),
                    (F.col("reached") | F.col("marked").isNotNull()).alias("reached")))
    return state.where("reached").select("file", "offset")


def _split_block(value: Column) -> tuple[Column, Column]:
    """HTTP headers and payload of a chunk: record headers, block, closing blank line."""
    block = F.substr(value, F.locate(BLANK_LINE, value) + 4)
    at = F.locate(BLANK_LINE, block)
    return F.substr(block, F.lit(1), at), F.substr(block, at + 4, F.char_length(block) - at - 7)


def read_archives(spark: SparkSession, path: str,
                  describe: Callable[[Column], dict[str, Column]] = lambda p: {"payload": p}) -> DataFrame:
    """All records of the archives under ``path``, one row each.

    Returns ``record_id``, ``record_type``, ``refers_to``, ``url``, ``digest``
    (as the headers give them), ``http_bytes`` (payload size by the HTTP
    headers) and the columns that ``describe`` derives from the payload.  They
    are computed where the payload is read, so a caller who needs a digest or a
    length moves no payloads.  The payload of a revisit is empty.  Text that no
    chain of records reaches is not returned; an archive whose first bytes open
    no record yields nothing.
    """
    chunks = (spark.read.option("lineSep", MAGIC).text(path)
              .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                      F.monotonically_increasing_id().alias("place"), "value"))
    header = lambda name: F.nullif(F.regexp_extract("head", rf"(?im)^{name}:\s*(.*?)\s*$", 1), F.lit(""))
    size = F.octet_length("value").cast("long")
    at = F.locate(BLANK_LINE, F.col("value"))

    def parsed(rows: DataFrame) -> DataFrame:
        """Header fields; ``length`` is that of the record by its headers, from the opening line on."""
        rows = rows.withColumn("head", F.when(at > 0, F.substr("value", F.lit(1), at - 1)))
        length = len(MAGIC) + F.octet_length("head") + 8 + header("Content-Length").try_cast("long")
        rows = rows.withColumn("length", length)
        http, payload = _split_block(F.col("value"))
        return rows.select(
            *[c for c in rows.columns if c not in ("value", "head", "length")], "length", size.alias("size"),
            F.xxhash64("value").alias("content"),
            header("WARC-Record-ID").alias("record_id"), header("WARC-Type").alias("record_type"),
            header("WARC-Refers-To").alias("refers_to"), header("WARC-Target-URI").alias("url"),
            header("WARC-Payload-Digest").alias("digest"),
            F.regexp_extract(http, r"(?i)Content-Length:\s*(\d+)", 1).try_cast("long").alias("http_bytes"),
            *[c.alias(n) for n, c in describe(payload).items()])

    in_file = Window.partitionBy("file").orderBy("block", "place")
    before = F.sum(F.col("size") + len(MAGIC)).over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    found = checkpointed(parsed(chunks).withColumn("offset", before - len(MAGIC)).where("offset is not null"))
    real = chained(found.where("length is not null")
                   .select("file", "offset", (F.col("offset") + F.col("length")).alias("successor")))
    marked = found.join(real.withColumn("real", F.lit(True)), ["file", "offset"], "left")
    whole = (F.col("length") == F.col("size") + len(MAGIC))
    fields = [c for c in found.columns if c not in ("file", "block", "place", "offset", "length", "size", "content")]
    records = marked.where(F.col("real") & whole).select(fields)

    # Records whose payload holds the opening line: their chunks are read again and joined.
    owner = (F.last(F.when(F.col("real"), F.struct("offset", "length")), True)
             .over(Window.partitionBy("file").orderBy("offset")))
    pieces = checkpointed(marked.withColumn("owner", owner)
                          .where(F.col("real").isNull() | ~whole)
                          .where("owner is not null and offset < owner.offset + owner.length")
                          .select("file", "offset", "content", F.col("owner.offset").alias("of")))
    if pieces.isEmpty():
        return records
    wanted = pieces.select("file", "content").distinct()
    if wanted.count() <= BROADCAST_CHUNKS:
        wanted = F.broadcast(wanted)
    texts = (chunks.withColumn("content", F.xxhash64("value")).join(wanted, ["file", "content"])
             .select("file", "content", "value").dropDuplicates(["file", "content"]))
    joined = (pieces.join(texts, ["file", "content"]).groupBy("file", "of")
              .agg(F.sort_array(F.collect_list(F.struct("offset", "value"))).alias("parts"))
              .select(F.array_join("parts.value", MAGIC).alias("value")))
    return records.unionByName(parsed(joined).select(fields))
