"""Removal of passages that repeat across documents.

A window is ``WINDOW`` consecutive words.  A word goes if a window that covers it also starts
in a document with a smaller id.  Comparing windows one by one would send every word 13 times.
Instead, consecutive windows with the same minimiser - the smallest hash among their 3-word
grams - travel as one string of words to the partition of that minimiser.  Equal windows have
equal minimisers and meet there, where sorting finds them and the smallest document of each.

Frequent grams rank last, so they are the minimiser only of windows that hold no other gram:
windows inside a frequent passage.  These give the same strings in every document, and a
task sends equal strings once.  The documents that such a string stands for receive the
answer through a join, which Spark can split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.text import read_table, slices, words_of
from sparkrec.session import materialize

WINDOW = 13
GRAM = 3
# Grams are counted by hash; a hash this many times as frequent as the mean is frequent.
SLOTS = 1 << 20
FREQUENT = 16
# The minimisers are worked off in this many parts, so that only one part of the strings,
# which repeat each word about three times, is on disk at once.
PARTS = 3
# Words that are compared at once; a minimiser is never divided.
WORDS_AT_ONCE = 1 << 20
# Documents without an id rank after all others.
NO_ID = (1 << 63) - 1
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _gram_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` words from each word on, as far as there are so many."""
    coded = words.dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.cast(pa.binary()).to_pylist()), np.uint64, len(coded.dictionary))
    single = hashes[coded.indices.to_numpy()]
    n = max(len(words) - GRAM + 1, 0)
    mixed = np.zeros(n, np.uint64)
    for i in range(GRAM):
        mixed = (mixed ^ single[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - width + size], values[width - size :]) if size < width else values


def _frequent_slots(docs: DataFrame) -> np.ndarray:
    """Which gram hashes, by their last bits, are frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in slices(batches, "text"):
            words, _ = words_of(batch.column("text"))
            counts += np.bincount((_gram_hashes(words) & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
        # A slot above the mean of all tasks is above the mean of some task.
        used = np.flatnonzero(counts > counts.mean())
        yield pa.record_batch({"slot": used, "n": counts[used], "total": np.where(np.arange(len(used)) == 0, counts.sum(), 0)})

    counts = docs.select("text").mapInArrow(count, "slot long, n long, total long").groupBy("slot").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    counts = materialize(counts, "gram-counts")
    total = counts.select(F.sum("total")).scalar()
    found = counts.where(F.col("n") * SLOTS > F.coalesce(total, F.lit(0)) * FREQUENT).select("slot").toArrow()["slot"].to_numpy()
    frequent = np.zeros(SLOTS, bool)
    frequent[found] = True
    return frequent


def _strings(batch: pa.RecordBatch, frequent: np.ndarray, part: int) -> Iterator[pa.RecordBatch]:
    """The runs of windows of these documents whose minimiser belongs to ``part``.

    A string that occurs once here has ``doc`` and ``at``, its place.  One that occurs more
    often comes once, with ``digest`` and the smallest ``doc``; its places follow without
    ``words``.
    """
    words, counts = words_of(batch.column("text"))
    if len(words) < WINDOW:
        return
    ends = np.cumsum(counts)
    hashes = _gram_hashes(words)
    order = (hashes >> np.uint64(1)) | (frequent[(hashes & np.uint64(SLOTS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(63))
    keys = _sliding_min(order, WINDOW - GRAM + 1)
    # A window must not reach into the next document.
    inside = np.repeat(ends, counts)[: len(keys)] - np.arange(len(keys)) >= WINDOW
    fresh = np.append(True, (keys[1:] != keys[:-1]) | ~inside[:-1])
    first = np.flatnonzero(inside & fresh)
    last = np.flatnonzero(inside & np.append(fresh[1:] | ~inside[1:], True))
    mine = keys[first] % np.uint64(PARTS) == part
    first, last = first[mine], last[mine]
    if not len(first):
        return
    lengths = last - first + WINDOW
    offsets = np.append(0, np.cumsum(lengths))
    picked = np.repeat(first - offsets[:-1], lengths) + np.arange(offsets[-1])
    text = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.take(pa.array(picked))), " ")
    owner = np.searchsorted(ends, first, side="right")
    doc = batch.column("doc").to_numpy()[owner]
    at = batch.column("base").to_numpy()[owner] + first - (ends - counts)[owner]
    key = keys[first].view(np.int64)

    same = text.dictionary_encode().indices.to_numpy()
    repeated = np.bincount(same)[same] > 1
    once, again = np.flatnonzero(~repeated), np.flatnonzero(repeated)
    ranked = again[np.lexsort((doc[again], same[again]))]
    lead = ranked[np.append(True, np.diff(same[ranked]) != 0)[: len(ranked)]]
    digests = dict(zip(same[lead].tolist(), map(xxhash.xxh3_128_digest, text.take(pa.array(lead)).cast(pa.binary()).to_pylist())))

    def rows(which: np.ndarray, words: bool, digest: bool, place: bool) -> pa.RecordBatch:
        n = len(which)
        return pa.record_batch({
            # Places need no company; they go anywhere.
            "key": key[which] if words else key[which] ^ (at[which] * 0x9E3779B1 + doc[which] * 0x85EBCA77),
            "words": text.take(pa.array(which)) if words else pa.nulls(n, pa.string()),
            "digest": pa.array([digests[s] for s in same[which].tolist()], pa.binary()) if digest else pa.nulls(n, pa.binary()),
            "doc": doc[which],
            "at": pa.array(at[which]) if place else pa.nulls(n, pa.int64()),
        })

    yield rows(once, True, False, True)
    yield rows(lead, True, True, False)
    yield rows(again, False, True, True)


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in groups of about ``WORDS_AT_ONCE`` words, cut between keys."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += pc.sum(pc.binary_length(batch.column("words"))).as_py() or 0
        if size > WORDS_AT_ONCE * 6:
            table = pa.Table.from_batches(held)
            cut = int(np.searchsorted(table["key"].to_numpy(), table["key"][-1].as_py()))
            if cut:
                yield table.slice(0, cut)
                # A copy, as a slice would keep the whole table in memory.
                held = table.slice(cut).take(pa.array(np.arange(len(table) - cut))).to_batches()
                size = sum(pc.sum(pc.binary_length(b.column("words"))).as_py() or 0 for b in held)
    if held:
        yield pa.Table.from_batches(held)


def _spans(flags: np.ndarray, row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last positions of the stretches in which ``flags`` holds and row and value stay
    the same."""
    change = np.append(True, (row[1:] != row[:-1]) | (value[1:] != value[:-1]) | ~flags[:-1])
    first = np.flatnonzero(flags & change)
    return first, np.flatnonzero(flags & np.append(change[1:] | ~flags[1:], True))


def _repeats(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Places that go (``doc``, ``at``, ``length``), places that wait for the answer to their
    string (``digest``, ``doc``, ``at``), and such answers (``digest``, ``at`` from the string's
    start, ``length``, ``least``: the smallest document with these windows)."""

    def rows(digest: pa.Array, doc: object, at: object, length: object, least: object) -> pa.RecordBatch:
        columns = {"digest": (digest, pa.binary()), "doc": (doc, pa.int64()), "at": (at, pa.int64()), "length": (length, pa.int64()), "least": (least, pa.int64())}
        n = next(len(c) for c, _ in columns.values() if c is not None)
        return pa.record_batch({k: pa.nulls(n, t) if c is None else pa.array(c, t) if isinstance(c, np.ndarray) else c for k, (c, t) in columns.items()})

    waiting = table.filter(pc.is_null(table["words"])).combine_chunks()
    if len(waiting):
        yield rows(*(waiting[c].combine_chunks() for c in ("digest", "doc", "at")), None, None)
    strings = table.filter(pc.is_valid(table["words"])).combine_chunks()
    if not len(strings):
        return
    words, counts = words_of(strings["words"].combine_chunks())
    codes = words.dictionary_encode().indices.to_numpy()
    windows = counts - WINDOW + 1
    row = np.repeat(np.arange(len(windows)), windows)
    starts = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    place = np.repeat(np.cumsum(counts) - counts, windows) + starts
    doc = strings["doc"].to_numpy()

    # Most windows are alone; a hash of the codes tells, and the words decide on the rest.
    weights = np.random.default_rng(1).integers(1, 1 << 63, WINDOW, np.int64).astype(np.uint64) | np.uint64(1)
    mixed = np.zeros(len(place), np.uint64)
    for i, weight in enumerate(weights):
        mixed += codes[place + i].astype(np.uint64) * weight
    by_hash = np.argsort(mixed)
    alike = mixed[by_hash][1:] == mixed[by_hash][:-1]
    met = by_hash[np.append(False, alike) | np.append(alike, False)]
    least = doc[row]
    if len(met):
        grid = np.stack([codes[place[met] + i] for i in range(WINDOW)])
        order = np.lexsort(grid)
        grid = grid[:, order]
        heads = np.flatnonzero(np.append(True, (grid[:, 1:] != grid[:, :-1]).any(axis=0)))
        smallest = np.minimum.reduceat(doc[row[met[order]]], heads)
        least[met[order]] = np.repeat(smallest, np.diff(np.append(heads, len(met))))

    named = strings["digest"].is_valid().to_numpy()
    first, last = _spans((least < doc[row]) & ~named[row], row, np.zeros(len(row), bool))
    if len(first):
        yield rows(None, doc[row[first]], pc.fill_null(strings["at"], 0).to_numpy()[row[first]] + starts[first], last - first + WINDOW, None)
    if named.any():
        ids = strings["digest"].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
        lead = np.zeros(len(named), bool)
        lead[np.flatnonzero(named)[np.unique(ids[named], return_index=True)[1]]] = True
        first, last = _spans(lead[row], row, least)
        yield rows(strings["digest"].combine_chunks().take(pa.array(row[first])), None, starts[first], last - first + WINDOW, least[first])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc``, ``at``, ``length``: stretches of words that go.  ``docs`` has ``doc``, ``text`` and
    ``base``, which is added to the number of the first word; stretches may overlap."""
    spark = docs.sparkSession
    frequent = spark.sparkContext.broadcast(_frequent_slots(docs))

    def found(part: int) -> DataFrame:
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                yield from _strings(batch, frequent.value, part)

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _whole_keys(batches):
                yield from _repeats(table)

        strings = docs.mapInArrow(cut, "key long, words string, digest binary, doc long, at long")
        return strings.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "digest binary, doc long, at long, length long, least long")

    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        parts = [materialize(found(part), "repeated-windows") for part in range(PARTS)]
    finally:
        spark.conf.unset(CLEANUP) if before is None else spark.conf.set(CLEANUP, before)
    spans = []
    for part in parts:
        places = part.where("digest IS NOT NULL AND doc IS NOT NULL").select("digest", "doc", "at")
        answers = part.where("digest IS NOT NULL AND doc IS NULL").select("digest", F.col("at").alias("start"), "length", "least")
        told = places.join(answers, "digest").where("least < doc").select("doc", (F.col("at") + F.col("start")).alias("at"), "length")
        spans += [part.where("digest IS NULL").select("doc", "at", "length"), told]
    whole = spans[0]
    for more in spans[1:]:
        whole = whole.unionByName(more)
    return whole


def _without_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, counts = words_of(batch.column("text"))
    begins = np.cumsum(counts) - counts
    spans = batch.column("spans")
    owner = pc.list_parent_indices(spans).to_numpy()
    at, length = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in pc.list_flatten(spans).flatten())
    base = batch.column("base").to_numpy()[owner]
    # Rows that share an id but not the text have another base.
    own = (at >= base) & (at < base + counts[owner])
    first = (begins[owner] + at - base)[own]
    depth = np.bincount(first, minlength=len(words) + 1) - np.bincount(first + length[own], minlength=len(words) + 1)
    kept = np.cumsum(depth)[: len(words)] == 0
    left = np.add.reduceat(np.append(kept, False), np.append(begins, len(words)), dtype=np.int64)[:-1] * (counts > 0) if len(words) else counts
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(left)), pa.int32()), words.filter(pa.array(kept)))
    return pa.record_batch({
        "doc_id": batch.column("doc_id"), "text": pc.binary_join(lists, " "),
        "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(counts - left, pa.int64()),
    })


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, text (the kept words, joined by one space), n_words (before) and n_removed of
    every row of ``docs``.

    Needs doc_id (long) and text; other columns are ignored.  A null text has no words.  Rows
    without a doc_id rank after all others and take nothing from each other.  Repeated rows are
    one document and give repeated results.  An empty table gives an empty one.
    """
    # Where the hash of a text begins its word numbers, rows with the same id stay apart.
    base = F.shiftleft(F.coalesce(F.xxhash64("text"), F.lit(0)).bitwiseAND(F.lit(0x3FFFFFFF)), 32)
    named = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), base.alias("base"))
    spans = repeated_spans(named.select("doc", "text", "base")).groupBy("doc").agg(F.collect_list(F.struct("at", "length")).alias("spans"))
    joined = named.join(spans, "doc", "left").select("doc_id", "text", "base", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield _without_spans(batch)

    return joined.mapInArrow(run, "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of words, how many of them repeat a passage of 13 words from a
    document with a smaller id, and the SHA-256 of the words that stay."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
