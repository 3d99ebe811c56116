"""Near-duplicate documents by SimHash fingerprints of word shingles.

Fingerprints that differ in at most ``MAX_BITS`` bits are linked, and linked documents form
one component.  The search embeds a fingerprint as the bit counts of its 2-bit segments:
the Manhattan distance of two embeddings never exceeds the number of differing bits.  With
at most 3 differing bits, the counts of one 32-bit half differ by at most 1, so the halves'
counts are the cells of a grid, and a fingerprint meets every partner in its own cell or in
a neighbouring one.  Every meeting is then checked on the exact bits.

Cells and fingerprints are many and compress well: a table of a few MB can take hundreds in
memory.  So joins merge sorted sides and never broadcast one through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.text import read_table, slices
from sparkrec.operators.components import connected_components
from sparkrec.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Cells with more members than this are compared in blocks of it, one pair of blocks a task.
CELL_BLOCK = 1024
# Members of a cell up to which all its pairs are joined directly.
SMALL_CELL = 32


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    A-Z are lower-cased; a text with fewer words than a shingle is one shingle, a text
    without words (or null) has fingerprint 0.  Repeated shingles count each time.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    windows = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    digests = b"".join(map(xxhash.xxh64_digest, map(b" ".join, windows), repeat(HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
    # Eight one-byte counters are added at once; after 255 rows they are emptied.
    counters = np.add.reduceat(bits.view(np.uint64), np.arange(0, len(bits), 255), axis=0)
    ones = counters.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(bits)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with its text column replaced by ``fingerprint`` (long)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            prints = [fingerprint(t, shingle_words) for t in batch.column(text).to_pylist()]
            rest = [batch.column(c) for c in others]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(prints, pa.int64())], [*others, "fingerprint"])

    others = [c for c in docs.columns if c != text]
    schema = docs.select(*others).schema.add("fingerprint", "long")
    return docs.mapInArrow(run, schema)


def _cells(prints: DataFrame) -> DataFrame:
    """Each fingerprint in its own cell of both halves' grids (``home``) and in those cells
    above it that differ by 1 in one count; of two neighbours, one lies above the other."""
    even = F.lit(0x55555555).cast("long")
    fp = F.col("fingerprint")

    def half(which: int) -> Column:
        bits = F.shiftrightunsigned(fp, 32 * which).bitwiseAND(F.lit(0xFFFFFFFF).cast("long"))
        counts = bits.bitwiseAND(even) + F.shiftright(bits, 1).bitwiseAND(even)
        return F.struct(F.lit(which).alias("half"), counts.alias("counts"))

    at = prints.select("fingerprint", F.explode(F.array(half(0), half(1))).alias("at")).select("fingerprint", "at.*")
    steps = F.array(F.lit(0).cast("long"), *[F.lit(1 << (2 * i)).cast("long") for i in range(16)])
    moved = at.select("fingerprint", "half", "counts", F.explode(steps).alias("step"))
    # A 2-bit segment holds at most 2 ones.
    full = F.col("counts").bitwiseAND(F.col("step") * 2) != 0
    cell = (F.col("counts") + F.col("step")) * 2 + F.col("half")
    return moved.where(~full).select("fingerprint", cell.alias("cell"), (F.col("step") == 0).alias("home"))


def differing_bits(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _spanning_links(batch: pa.Table, max_bits: int) -> pa.Table:
    """Links that connect whatever is linked, directly or through others, within one block
    pair: one per fingerprint at most."""
    left = np.unique(batch.column("fingerprint").to_numpy())
    a, b = [], []
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            node = frontier.pop()
            near = np.bitwise_count(left ^ node) <= max_bits
            found = left[near]
            a += [node] * len(found)
            b += found.tolist()
            frontier += found.tolist()
            left = left[~near]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints with at most ``max_bits`` (up to 3)
    differing bits; they connect exactly what all such links connect.

    Fingerprints in small cells are joined pair by pair.  A crowded cell - thousands of
    copies with small edits - would give all its pairs; it is dealt out in pairs of blocks,
    each of which returns a spanning forest only.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    cells = _cells(prints.select("fingerprint").distinct())
    met = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("members"), F.max("home").alias("lived_in")).where("members > 1 AND lived_in")
    shared = materialize(cells.join(met.select("cell", "members").hint("merge"), "cell"), "simhash-cells")

    small = shared.where(F.col("members") <= SMALL_CELL)
    home = small.where("home").select("cell", F.col("fingerprint").alias("a"))
    pairs = home.join(small.select("cell", F.col("fingerprint").alias("b"), "home").hint("merge"), "cell").where(
        (~F.col("home") | (F.col("a") < F.col("b"))) & (differing_bits(F.col("a"), F.col("b")) <= max_bits)
    )

    blocks = F.ceil(F.col("members") / CELL_BLOCK).cast("int")
    large = shared.where(F.col("members") > SMALL_CELL).select(
        "cell", "fingerprint", blocks.alias("blocks"), F.pmod(F.xxhash64("fingerprint"), blocks).cast("int").alias("mine")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = large.select("cell", "fingerprint", "mine", other).select(
        "cell", "fingerprint", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j")
    )
    forests = dealt.groupBy("cell", "i", "j").applyInArrow(lambda t: _spanning_links(t, max_bits), "a long, b long")
    return pairs.select("a", "b").unionByName(forests).distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``docs`` with the text replaced by ``fingerprint`` and ``component``, a fingerprint
    that names the document's component."""
    prints = materialize(with_fingerprints(docs, "text", shingle_words), "simhash-prints")
    links = connected_components(fingerprint_links(prints, max_bits), "a", "b").withColumnRenamed("node", "fingerprint")
    return prints.join(materialize(links, "simhash-links").hint("merge"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (long) and component_id, the smallest doc_id that a document is
    linked to, directly or through others, itself included.

    Needs doc_id and text; other columns are ignored.  A null text is a text without words.
    Repeated rows give repeated results.  A null doc_id takes part but names a component
    only if all ids in it are null.
    """
    grouped = _grouped(docs.select("doc_id", "text"), shingle_words, max_bits)
    names = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(names.hint("merge"), "component").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: one row of each component stays, that
    with the smallest doc_id (null last).  Of rows that are equal in doc_id and text, one stays.
    """
    key = F.xxhash64("doc_id", "text")
    grouped = _grouped(docs.select("doc_id", "text", key.alias("row_key")), shingle_words, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    kept = materialize(grouped.groupBy("component").agg(first).select(F.col("first.row_key").alias("row_key")), "simhash-kept")
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("row_key"))
    return packed.join(kept.hint("merge"), "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and component of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
