"""Audit replicas of web archives (WARC) with Merkle trees.

Every record is hashed, and the hashes of ordered offset ranges are combined level by level
up to one root for each archive.  Two copies are compared from the roots down: only ranges
whose hashes differ are opened, until the damaged records are found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.session import materialize

# A node of each level covers 2^SHIFT bytes of an archive; above them is the root.
SHIFTS = (16, 22, 28)
PAGES_PER_ARCHIVE = 256


def warc_records(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as WARC records: ``archive``, ``page_id`` and ``record``
    (binary), PAGES_PER_ARCHIVE ids an archive.  A null url or html is empty; pages without id
    share an archive."""
    body = F.coalesce(F.col("html"), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(F.col("url"), F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    record = F.concat(head, body, F.lit("\r\n\r\n")).cast("binary")
    archive = F.format_string("pages-%08d.warc", F.coalesce(F.floor(F.col("page_id") / PAGES_PER_ARCHIVE), F.lit(-1)))
    return pages.select(archive.alias("archive"), "page_id", record.alias("record"))


def catalog(records: DataFrame) -> DataFrame:
    """What an audit needs to know of each record: ``archive``, ``offset``, ``page_id``,
    ``bytes`` and ``hash``.

    Records are measured and hashed where they are read; their bytes are never shuffled.
    Without a column ``offset``, the records of an archive follow each other by page_id.
    """
    kept = [c for c in ("archive", "offset", "page_id") if c in records.columns]
    rows = records.select(*kept, F.octet_length("record").cast("long").alias("bytes"), F.sha2("record", 256).alias("hash"))
    if "offset" not in kept:
        before = Window.partitionBy("archive").orderBy("page_id", "bytes", "hash").rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn("offset", F.coalesce(F.sum("bytes").over(before), F.lit(0).cast("long")))
    return rows.select("archive", "offset", "page_id", "bytes", "hash")


def _leaves(records: DataFrame) -> DataFrame:
    """One hash for each offset.  Several records at one offset are summed, so that no group
    is ever gathered in one row."""
    total = F.sum(F.xxhash64("hash").cast("decimal(20,0)")).cast("string")
    one = F.when(F.count(F.lit(1)) == 1, F.max("hash")).otherwise(F.sha2(F.concat_ws(":", F.count(F.lit(1)).cast("string"), total), 256))
    found = records.groupBy("archive", "offset").agg(one.alias("hash"), F.min("page_id").alias("page_id"), F.sum("bytes").alias("bytes"))
    return materialize(found.withColumnRenamed("offset", "node"), "fixity-leaves")


def _parents(nodes: DataFrame, parent: Column) -> DataFrame:
    """Each parent's hash is that of its children's hashes, in order of their ranges."""
    children = F.sort_array(F.collect_list(F.struct("node", "hash")))
    joined = F.array_join(F.transform(children, lambda c: F.concat_ws("=", c["node"].cast("string"), c["hash"])), ",")
    return materialize(nodes.groupBy("archive", parent.alias("node")).agg(F.sha2(joined, 256).alias("hash")), "fixity-nodes")


def tree(records: DataFrame) -> list[DataFrame]:
    """The tree's levels, from the records to the roots: ``archive``, ``node`` (number of the
    range) and ``hash``."""
    levels, below = [_leaves(records)], 0
    for shift in SHIFTS:
        levels.append(_parents(levels[-1], F.shiftright("node", shift - below)))
        below = shift
    return [*levels, _parents(levels[-1], F.lit(0).cast("long"))]


def _differing(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Nodes whose hashes differ, or that one side lacks."""
    sides = ours.select("archive", "node", F.col("hash").alias("ours"), F.lit(None).cast("string").alias("theirs")).unionByName(
        theirs.select("archive", "node", F.lit(None).cast("string").alias("ours"), F.col("hash").alias("theirs"))
    )
    both = sides.groupBy("archive", "node").agg(F.max("ours").alias("ours"), F.max("theirs").alias("theirs"))
    return both.where(~F.col("ours").eqNullSafe(F.col("theirs")))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Damaged records of ``replica``: ``archive``, ``offset``, ``page_id``, ``state``
    (changed, missing or extra), and the bytes that either side has there.

    Both tables are catalogs of records.  Records without archive or offset are compared like
    those of an archive or offset of their own; a null record counts as having a null hash.
    """
    ours, theirs = tree(original), tree(replica)
    differing = _differing(ours[-1], theirs[-1])
    steps = [SHIFTS[0], *[b - a for a, b in zip(SHIFTS, SHIFTS[1:])], None]
    for level in range(len(steps) - 1, -1, -1):
        opened = materialize(differing.select("archive", "node"), "fixity-differing")
        parent = F.lit(0).cast("long") if steps[level] is None else F.shiftright("n.node", steps[level])

        def inside(nodes: DataFrame) -> DataFrame:
            same = F.col("n.archive").eqNullSafe(F.col("o.archive")) & parent.eqNullSafe(F.col("o.node"))
            return nodes.alias("n").join(opened.alias("o"), same, "left_semi")

        differing = _differing(inside(ours[level]), inside(theirs[level]))
    found = materialize(differing, "fixity-differing").alias("d")

    def at(name: str) -> Column:
        return F.col("d.archive").eqNullSafe(F.col(f"{name}.archive")) & F.col("d.node").eqNullSafe(F.col(f"{name}.node"))

    state = F.when(F.col("d.theirs").isNull(), "missing").when(F.col("d.ours").isNull(), "extra").otherwise("changed")
    return (
        found.join(ours[0].alias("a"), at("a"), "left").join(theirs[0].alias("b"), at("b"), "left")
        .select(
            "d.archive", F.col("d.node").alias("offset"), F.coalesce("a.page_id", "b.page_id").alias("page_id"), state.alias("state"),
            F.col("a.bytes").alias("original_bytes"), F.col("b.bytes").alias("replica_bytes"),
        )
    )
