"""Remove passages that repeat, found by Rabin-Karp hashes of every word window."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.frames import row_version
from textmill.llm.hashing import WindowHasher, word_hashes

_RESULT = pa.schema([("n_words", pa.int64()),
                     ("removed", pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64())]))),
                     ("kept_text", pa.string())])


def split_words(text: str | None) -> list[bytes]:
    """Words as written, between ASCII blanks, tabs and line breaks."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def removal_intervals(repeated: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal intervals of words covered by repeated windows: starts and ends."""
    at = np.flatnonzero(repeated)
    if not len(at):
        return at, at
    apart = np.flatnonzero(np.diff(at) > width)
    return at[np.r_[0, apart + 1]], at[np.r_[apart, len(at) - 1]] + width


def remove_repeated_passages(docs: DataFrame, width: int = 35, unit_bytes: int = 4_000_000,
                             bucket_bytes: int = 24_000_000) -> DataFrame:
    """Cut every word covered by a window of ``width`` words that starts anywhere else too.

    Takes ``doc_id`` and ``text`` of ``docs``; other columns are ignored.
    Windows lie within one document and are judged on the texts as given, so
    all copies of a passage go, the first one included.  Returns one row per
    input row: ``doc_id``, ``n_words``, ``removed`` (maximal intervals, each
    with ``start`` and ``words``) and ``kept_text`` (words joined by a blank).
    A null or blank text has no words; repeated rows repeat each other.

    Documents are dealt into units of about ``unit_bytes`` of text.  A unit
    sends each distinct window hash once, so a passage that is everywhere costs
    one hash per unit, in sorted arrays cut by hash range.  A range of about
    ``bucket_bytes`` of text is counted in one task, which answers with a bit
    for each hash.  On far larger corpora raise both sizes with the memory of
    the workers, so that arrays stay long.  Hashes have 64 bits: among n windows
    about n * n / 2**65 pairs are taken for equal wrongly.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    units, buckets = (max(1, math.ceil(size / s)) for s in (unit_bytes, bucket_bytes))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    row_text = row_version()[1]
    dealt = docs.select("doc_id", "text", F.pmod(row_text, F.lit(units)).alias("unit")).groupBy("unit")

    def windows(table: pa.Table) -> list[np.ndarray]:
        hasher = WindowHasher(width)
        return [hasher(word_hashes(split_words(t.as_py()))) for t in table.column("text")]

    def send(key: tuple, table: pa.Table) -> pa.Table:
        found = np.unique(np.concatenate(windows(table)))
        bucket = ((found >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
        used = np.flatnonzero(np.diff(cuts))
        return pa.table({"unit": pa.array([key[0].as_py()] * len(used), pa.int64()),
                         "bucket": pa.array(used, pa.int64()),
                         "hashes": pa.array([found[cuts[b]:cuts[b + 1]].tobytes() for b in used], pa.binary())})

    def count(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(h.as_buffer(), np.uint64) for h in table.column("hashes")]
        ends = np.cumsum([len(p) for p in parts])
        every = np.concatenate(parts)
        del parts
        order = np.argsort(every)
        every = every[order]
        same = every[1:] == every[:-1]
        repeated = np.zeros(len(every), bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        masks = [np.packbits(m).tobytes() for m in np.split(repeated, ends[:-1])]
        sizes = np.diff(np.r_[0, ends])
        return pa.table({"unit": table.column("unit"), "bucket": table.column("bucket"),
                         "size": pa.array(sizes, pa.int64()), "mask": pa.array(masks, pa.binary())})

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        hashes = windows(table)
        known, times = np.unique(np.concatenate(hashes), return_counts=True) if hashes else (np.empty(0), 0)
        repeated = times > 1
        if len(known):
            rows = sorted(zip(*(answers.column(c).to_pylist() for c in ("bucket", "size", "mask"))))
            repeated = repeated | np.concatenate(
                [np.unpackbits(np.frombuffer(m, np.uint8), count=n).astype(bool) for _, n, m in rows])
        out = []
        for text, found in zip(table.column("text"), hashes):
            words = split_words(text.as_py())
            starts, ends = removal_intervals(repeated[np.searchsorted(known, found)], width) if len(found) else ([], [])
            kept, at = [], 0
            for start, end in zip(starts, ends):
                kept += words[at:start]
                at = end
            out.append({"n_words": len(words),
                        "removed": [{"start": int(s), "words": int(e - s)} for s, e in zip(starts, ends)],
                        "kept_text": b" ".join(kept + words[at:]).decode("utf-8", "surrogatepass")})
        result = pa.Table.from_pylist(out, schema=_RESULT)
        return result.add_column(0, "doc_id", table.column("doc_id"))

    answers = (dealt.applyInArrow(send, "unit long, bucket long, hashes binary")
               .groupBy("bucket").applyInArrow(count, "unit long, bucket long, size long, mask binary"))
    return dealt.cogroup(answers.groupBy("unit")).applyInArrow(
        cut, f"doc_id {id_type}, n_words long, removed array<struct<start:long,words:long>>, kept_text string")
