"""Near-duplicates by ProbMinHash sketches of weighted word shingles.

Every shingle of a document sends arrivals of a Poisson process whose rate is
the shingle's weight; each register of the sketch keeps the shingle that
arrived first.  Two sketches agree in a register with the probability Jaccard
similarity of the weighted sets.  Bands of registers give candidate pairs,
which are then verified on the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.components import connected_components
from textmill.llm.frames import ScratchTable, checkpointed, keep_rows, row_version, spread
from textmill.llm.hashing import WindowHasher, mix, text_blocks, word_hashes

PUNCTUATION = b".,;:!?\"'()[]"
BLOCK_CHARS = 4_000_000
#: Shingles of a block of a family, and how many sets one is compared with at a time.
BLOCK_BYTES, CHUNK = 256_000, 256
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, hasher: WindowHasher) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a text, sorted, and how often each occurs.

    Words are lower-cased and lose their punctuation.  A text shorter than one
    shingle is a single shingle of all its words; one without words has none.
    """
    words = (text or "").lower().encode("utf-8", "replace").translate(None, PUNCTUATION).split()
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.uint32)
    if len(words) < hasher.width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64), np.ones(1, np.uint32)
    found, counts = np.unique(hasher(word_hashes(words)), return_counts=True)
    return found, counts.astype(np.uint32)


def prob_min_hash(hashes: np.ndarray, weights: np.ndarray, owner: np.ndarray, docs: int,
                  registers: int) -> np.ndarray:
    """Sketches of ``docs`` weighted sets, one row of ``registers`` hashes each.

    All sets advance together: in each round every element still in the race
    sends its next arrival to a random register.  An element leaves once its
    arrivals are later than all registers of its set, so the work per set is
    near its size plus the number of registers.
    """
    first = np.full((docs, registers), np.inf)
    winner = np.zeros((docs, registers), np.uint64)
    flat_first, flat_winner = first.reshape(-1), winner.reshape(-1)
    state, time = hashes.copy(), np.zeros(len(hashes))
    latest = np.full(docs, np.inf)
    while len(hashes):
        state = state + _STEP
        draw = mix(state)
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53) / weights
        slot = owner * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(flat_first, slot, time)
        won = flat_first[slot] == time
        flat_winner[slot[won]] = hashes[won]
        racing = np.flatnonzero(np.bincount(owner, minlength=docs))
        latest[racing] = first[racing].max(axis=1)
        on = time < latest[owner]
        hashes, weights, owner, state, time = hashes[on], weights[on], owner[on], state[on], time[on]
    return winner


def band_keys(sketches: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of ``rows`` registers, different for equal contents of different bands."""
    places = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
    keys = (sketches.reshape(-1, bands, rows) * places).sum(axis=2, dtype=np.uint64)
    return mix(keys + np.arange(bands, dtype=np.uint64) * _STEP).view(np.int64)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two weighted sets (sorted hashes, weights).

    It is the sum over common elements d of 1 / sum_e max(x_e / x_d, y_e / y_d);
    equal to plain Jaccard where all weights are 1.
    """
    if (a[1] == 1).all() and (b[1] == 1).all():
        both = len(np.intersect1d(a[0], b[0]))
        return both / max(1, len(a[0]) + len(b[0]) - both)
    union = np.union1d(a[0], b[0])
    x, y = (np.bincount(np.searchsorted(union, s[0]), s[1], len(union)) for s in (a, b))
    with np.errstate(divide="ignore"):
        order = np.argsort(y / np.where(x > 0, x, 1) + np.where(x > 0, 0, np.inf))
    x, y = x[order], y[order]
    # For d at place i: elements before it have the larger x_e / x_d, those after it y_e / y_d.
    x_before = np.cumsum(x)
    y_after = y.sum() - np.cumsum(y)
    both = (x > 0) & (y > 0)
    return float((1 / (x_before[both] / x[both] + y_after[both] / y[both])).sum()) if both.any() else 0.0


def pack(hashes: np.ndarray, weights: np.ndarray) -> bytes:
    """A weighted set in four bytes an element, eight where some weight is not 1.

    Half of each hash tells the shingles of two documents apart well enough.
    """
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    return np.uint32(len(short)).tobytes() + short.tobytes() + (b"" if (weights == 1).all() else weights.tobytes())


def unpack(blob: bytes) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(blob, np.uint32)
    n = int(values[0])
    return values[1:n + 1], values[n + 1:] if len(values) > n + 1 else np.ones(n, np.uint32)


def _sketches(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """Per document: digest of its weighted shingles, band hashes, and the shingles.

    Within a task only the first of several documents with equal shingles
    carries them, so a mass of copies stays small.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = WindowHasher(width), set()
        for batch in batches:
            for start, texts in text_blocks(batch.column("text").to_pylist(), BLOCK_CHARS):
                sets = [shingles(t, hasher) for t in texts]
                sizes = np.array([len(s[0]) for s in sets])
                digests = [xxhash.xxh3_128_digest(h.tobytes() + w.tobytes()) if len(h) else None for h, w in sets]
                new = [d is not None and not (d in seen or seen.add(d)) for d in digests]
                owner = np.repeat(np.arange(int(sum(new))), sizes[new])
                picked = [s for s, n in zip(sets, new) if n]
                found = {}
                if picked:
                    sketch = prob_min_hash(np.concatenate([s[0] for s in picked]),
                                           np.concatenate([s[1] for s in picked]).astype(float),
                                           owner, len(picked), bands * rows)
                    keys = band_keys(sketch, bands, rows)
                    found = dict(zip(np.flatnonzero(new).tolist(), keys.tolist()))
                n = len(texts)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(start, n) for c in ("doc_id", "_row_id", "_row_text")),
                     pa.array(digests, pa.binary()),
                     pa.array([found.get(i) for i in range(n)], pa.list_(pa.int64())),
                     pa.array([pack(*s) if k else None for s, k in zip(sets, new)], pa.binary())],
                    names=["doc_id", "_row_id", "_row_text", "node", "bands", "shingles"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", *row_version(), "text").mapInArrow(
        run, f"doc_id {id_type}, _row_id {id_type}, _row_text long, node binary, bands array<long>, shingles binary")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose exact similarity reaches the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = [probability_jaccard(unpack(x), unpack(y)) >= similarity
                     for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    held = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"))
    return held.select("a", "b", "x", "y").mapInArrow(run, "a binary, b binary")


def _long_bands(sets: DataFrame, bands: int = 48, rows: int = 10) -> DataFrame:
    """One row per node and long band; a pair at 0.8 shares one with probability 0.996."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [unpack(b) for b in part.column("shingles").to_pylist()]
                sizes = [len(h) for h, _ in found]
                sketch = prob_min_hash(mix(np.concatenate([h for h, _ in found]).astype(np.uint64)),
                                       np.concatenate([w for _, w in found]).astype(float),
                                       np.repeat(np.arange(len(found)), sizes), len(found), bands * rows)
                keys = band_keys(sketch, bands, rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("node").take(pa.array(np.repeat(np.arange(len(found)), bands))),
                     pa.array(keys.reshape(-1))], names=["node", "bucket"])

    return spread(sets.select("node", "shingles")).mapInArrow(run, "node binary, bucket long")


def _star_links(members: DataFrame, sets: DataFrame, similarity: float, rounds: int) -> DataFrame:
    """Compare every node of a bucket with the bucket's pivot, the node of highest ``rank``.

    Nodes unlike their pivot try again with a pivot of their own, ``rounds``
    times in all.  Nodes with the pivot's ``root`` are linked to it already.
    """
    links, rest = None, members
    for _ in range(rounds):
        pivots = (rest.groupBy("bucket").agg(F.max(F.struct("rank", "node", "root")).alias("pivot"))
                  .select("bucket", F.col("pivot.node").alias("a"), F.col("pivot.root").alias("root_a")))
        spokes = rest.join(pivots, "bucket").where("root <> root_a").drop("root_a")
        found = _verified(spokes.select("a", F.col("node").alias("b")).distinct(), sets, similarity)
        links = checkpointed(found if links is None else links.union(found))
        rest = checkpointed(spokes.join(links, (spokes.a == links.a) & (spokes.node == links.b), "left_anti")
                            .select(members.columns))
        if rest.isEmpty():
            break
    return links


def _families(open_: DataFrame, sets: DataFrame) -> DataFrame:
    """Join nodes that share a long band with nodes of other components: ``node``, ``family``."""
    banded = checkpointed(_long_bands(sets.join(open_, "node", "left_semi")).join(open_, "node"))
    divided = (banded.groupBy("bucket").agg(F.min("root").alias("x"), F.max("root").alias("y"), F.min("node").alias("b"))
               .where("x <> y").select("bucket", "b"))
    stars = connected_components(banded.join(divided, "bucket").select(F.col("node").alias("a"), "b"))
    return stars.union(stars.select("root", "root")).distinct().toDF("node", "family")


def links_between(first: np.ndarray, second: np.ndarray, sets: list[tuple[np.ndarray, np.ndarray]],
                  roots: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links that join the components of all similar pairs of ``first`` and ``second`` (places in ``sets``).

    Each set is compared with ``CHUNK`` others at a time.  For a common element
    d, sum_e max(x_e / x_d, y_e / y_d) is at least the same sum with x_e / x_d
    for every common e.  That bounds the similarity, exactly where all weights
    are 1; pairs above the threshold are then verified.
    """
    links, roots = [], roots.copy()
    _, column, counts = np.unique(np.concatenate([h for h, _ in sets]), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    ends = np.cumsum([len(h) for h, _ in sets])[:-1]
    columns, weights = [], []
    for at, (_, w) in zip(np.split(column, ends), sets):
        held = counts[at] > 1
        columns.append(shared[at[held]])
        weights.append(w[held].astype(np.float32))
    totals = np.array([w.sum() for _, w in sets], np.float32)
    for start in range(0, len(second), CHUNK):
        others = second[start:start + CHUNK]
        table = np.zeros((int((counts > 1).sum()), len(others)), np.float32)
        for j, other in enumerate(others):
            table[columns[other], j] = weights[other]
        for i in first:
            if (roots[others] == roots[i]).all():
                continue
            x, y = weights[i][:, None], table[columns[i]]
            alone = totals[others] - y.sum(axis=0)
            if (x == 1).all() and totals[i] == len(sets[i][0]) and y.max(initial=0) <= 1:
                bound = (totals[others] - alone) / (totals[i] + alone)
            else:
                bound = (x * y / (totals[i] * y + alone * x + np.float32(1e-9))).sum(axis=0)
            for other in others[(bound >= similarity - 1e-3) & (roots[others] != roots[i])]:
                if roots[other] != roots[i] and probability_jaccard(sets[i], sets[other]) >= similarity:
                    links.append((i, other))
                    roots[roots == roots[other]] = roots[i]
    return links


def _family_links(families: DataFrame, open_: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Compare all nodes of a family that are in different components.

    Families are cut into blocks of about ``BLOCK_BYTES`` and every pair of
    blocks is a group of its own, so a large family is dealt over all tasks.
    The nodes of its largest component do not meet each other.
    """
    def run(table: pa.Table) -> pa.Table:
        block, low, high = (table.column(c).to_numpy() for c in ("block", "low", "high"))
        _, roots = np.unique(np.array(table.column("root").to_pylist(), object), return_inverse=True)
        found = links_between(np.flatnonzero(block == low), np.flatnonzero(block == high),
                              [unpack(b) for b in table.column("shingles").to_pylist()], roots, similarity)
        nodes = table.column("node")
        return pa.table({name: nodes.take(pa.array([int(link[k]) for link in found], pa.int64()))
                         for k, name in enumerate("ab")})

    placed = checkpointed(families.join(open_, "node").join(sets, "node"))
    size = F.sum(F.octet_length("shingles"))
    blocks = lambda total: F.greatest(F.lit(1), F.ceil(total / BLOCK_BYTES)).cast("int")
    cuts = (placed.groupBy("family", "root").agg(size.alias("size"))
            .groupBy("family").agg(F.sum("size").alias("total"), F.max(F.struct("size", "root")).alias("main"))
            .select("family", F.col("main.root").alias("main"), blocks(F.col("main.size")).alias("inner"),
                    blocks(F.col("total") - F.col("main.size")).alias("outer")))
    is_main, place = F.col("root") == F.col("main"), F.xxhash64("node")
    met = placed.join(cuts, "family").select(
        "family", "node", "root", "shingles",
        F.when(is_main, F.col("outer") + F.pmod(place, "inner")).otherwise(F.pmod(place, "outer")).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("outer") - 1 + F.when(is_main, 0).otherwise(F.col("inner")))).alias("_with"))
    keys = ["family", "low", "high"]
    dealt = met.withColumns({"low": F.least("block", "_with"), "high": F.greatest("block", "_with")}).drop("_with")
    partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(partitions, *keys).groupBy(*keys).applyInArrow(run, "a binary, b binary")


def _links(members: DataFrame, sets: DataFrame, similarity: float, rounds: int) -> DataFrame:
    """Verified links that connect the similar nodes of every bucket.

    Nodes are first compared with pivots, which joins most near-copies at
    little cost.  Where a bucket still holds several components, its nodes are
    sketched again in longer bands, which hold little but truly similar nodes.
    Nodes that meet there, directly or through others, are a family, and all
    its nodes of different components are compared.  In a large family of texts
    just below the threshold that work grows with the square of its size.
    """
    links = _star_links(members.withColumn("root", F.col("node")).withColumn("rank", F.lit(0)),
                        sets, similarity, rounds)
    roots = connected_components(links)
    placed = (members.join(roots, "node", "left")
              .select("bucket", "node", F.coalesce("root", "node").alias("root")))
    divided = placed.groupBy("bucket").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y")
    open_ = checkpointed(placed.join(divided, "bucket").select("node", "root").distinct())
    if open_.isEmpty():
        return links
    return (roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
            .union(checkpointed(_family_links(_families(open_, sets), open_, sets, similarity))))


def near_copies(docs: DataFrame, similarity: float = 0.8, width: int = 5, bands: int = 24,
                rows: int = 5, star_rounds: int = 2) -> DataFrame:
    """Group documents whose weighted ``width``-word shingles are near-equal.

    Takes ``doc_id`` and ``text`` of ``docs``; other columns are ignored.  Two
    documents are linked when their probability Jaccard similarity is at least
    ``similarity``; a class holds all documents connected by links.  With 24
    bands of 5 registers a pair at 0.8 is found with probability 0.9999.

    Returns one row per input row: ``doc_id``, ``class_id`` (smallest id of the
    class), ``class_size``, ``kept`` (true for one row of each class, that of
    the smallest id), and ``_row_id``, ``_row_text`` for ``keep_rows``.

    A null or wordless text is a class of its own.  A text of fewer words than
    a shingle matches only texts of the same words.  Repeated rows are copies.
    """
    table = ScratchTable(_sketches(docs, width, bands, rows), "sketches")
    sketched = table.df.where("bands is not null")
    buckets = sketched.select("node", F.explode("bands").alias("bucket")).distinct()
    shared = buckets.groupBy("bucket").count().where("count > 1").select("bucket")
    members = checkpointed(buckets.join(shared, "bucket"))
    sets = checkpointed(
        sketched.select("node", "shingles").join(members.select("node").distinct(), "node", "left_semi")
        .groupBy("node").agg(F.first("shingles").alias("shingles")))
    roots = connected_components(_links(members, sets, similarity, star_rounds))
    lone = F.concat(F.lit("row "), F.col("_row_id"), F.lit(" "), F.col("_row_text")).cast("binary")
    classed = checkpointed(
        table.df.select("doc_id", "_row_id", "_row_text", "node").join(roots, "node", "left")
        .select("doc_id", "_row_id", "_row_text", F.coalesce("root", "node", lone).alias("class")))
    table.drop()
    best = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row_text")
    classes = classed.groupBy("class").agg(F.min(best).alias("best"), F.count("*").alias("class_size"))
    return (classed.join(classes, "class")
            .select("doc_id", F.col("best.doc_id").alias("class_id"), "class_size",
                    (F.col("doc_id").eqNullSafe(F.col("best.doc_id"))
                     & (F.col("_row_text") == F.col("best._row_text"))).alias("kept"),
                    "_row_id", "_row_text"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of each class of near-copies, all columns unchanged."""
    return keep_rows(docs, near_copies(docs).where("kept"))
