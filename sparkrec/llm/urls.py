"""Judge URLs: by host and path rules, and where no rule fits, by how much likelier the URL
is under a character model of accepted URLs than under one of rejected URLs.

Both are variable-order Markov models: the probability of a character after its longest
known context is smoothed with that after the next shorter one.  The examples are the URLs
that rules decide.  Their byte sequences are counted in a table, which grows with them; URLs
are scored in blocks, each joined with the counts of its distinct sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from sparkrec.llm.text import read_table, slices
from sparkrec.session import materialize

# A rule covers its host, all subdomains, and paths that start with its path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
LONGEST = 6
SMOOTHING = 2.0
# URLs of about this many bytes are scored together.
BLOCK_BYTES = 1 << 18
# Scores are gathered in steps of this size to find the threshold.
SCORE_STEP = 0.005


class Models(NamedTuple):
    """Counts of byte sequences in accepted and rejected URLs, and the least score of an
    accepted one."""

    counts: DataFrame  # sequence, good, bad
    threshold: float


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, _, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith("/" + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _sequences(urls: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequences of 0 to LONGEST bytes that end at each byte (LONGEST + 1, characters), as
    one number each: the bytes and, in the last 3 bits, how many they are.  Then each byte's
    place in its URL, and its URL."""
    framed = pc.binary_join_element_wise("\x02", urls, "\x03", "").cast(pa.large_string())
    _, offsets, data = framed.buffers()
    offsets = np.frombuffer(offsets, np.int64)[framed.offset : framed.offset + len(framed) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].astype(np.uint64)
    lengths = np.diff(offsets)
    place = np.arange(len(data)) - np.repeat(offsets[:-1] - offsets[0], lengths)
    gram, grams = np.zeros(len(data), np.uint64), [np.zeros(len(data), np.uint64)]
    for n in range(1, LONGEST + 1):
        gram = gram.copy()
        gram[n - 1 :] += data[: len(data) - n + 1] << np.uint64(8 * (n - 1))
        grams.append(gram * np.uint64(8) + np.uint64(n))
    return np.stack(grams).astype(np.int64), place, np.repeat(np.arange(len(lengths)), lengths)


def _distinct(sequences: np.ndarray, place: np.ndarray, of: np.ndarray | bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sequences that lie within one URL, and how often each occurs."""
    return np.unique(np.concatenate([s[(place >= n - 1) & of] for n, s in enumerate(sequences)]), return_counts=True)


def _log_likelihood(counts: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Log-probability of each byte after the bytes before it, from the counts of the
    sequences that end there."""
    chance = np.full(counts.shape[1], 1 / 256)
    for n in range(1, LONGEST + 1):
        context = np.roll(counts[n - 1], 1) if n > 1 else counts[0]
        longer = np.minimum((counts[n] + SMOOTHING * chance) / (np.maximum(context, counts[n]) + SMOOTHING), 1)
        chance = np.where(place >= n - 1, longer, chance)
    return np.log(chance)


def scores(urls: pa.Array, counts: pa.Table) -> np.ndarray:
    """Difference of the two log-likelihoods, per character.  ``counts`` (sequence, good, bad)
    lacks only sequences that were never counted."""
    sequences, place, owner = _sequences(urls)
    known, first = np.unique(counts["sequence"].to_numpy(), return_index=True)
    at = np.searchsorted(known, sequences)
    at[np.append(known, -1)[at] != sequences] = len(known)
    good, bad = (_log_likelihood(np.append(counts[kind].to_numpy()[first], 0)[at], place) for kind in ("good", "bad"))
    return np.bincount(owner, good - bad, len(urls)) / np.maximum(np.bincount(owner, minlength=len(urls)), 1)


def with_scores(pages: DataFrame, counts: DataFrame) -> DataFrame:
    """``pages`` with ``score``; null urls score as empty ones."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(slices(batches, "url", BLOCK_BYTES), first):
            yield batch.append_column("_block", pa.array(np.full(batch.num_rows, block)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("_block").to_numpy()
            for block in np.unique(blocks):
                urls = pc.fill_null(batch.column("url").filter(pa.array(blocks == block)), "")
                found, _ = _distinct(*_sequences(urls)[:2])
                yield pa.record_batch({"_block": np.full(len(found), block), "sequence": found})

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        urls = pc.fill_null(block["url"].combine_chunks(), "")
        return block.drop_columns("_block").append_column("score", pa.array(scores(urls, known)))

    blocks = materialize(pages.mapInArrow(cut, StructType([*pages.schema.fields, StructField("_block", LongType())])), "url-blocks")
    known = blocks.select("_block", "url").mapInArrow(look_up, "_block long, sequence long").join(counts, "sequence")
    return blocks.groupBy("_block").cogroup(known.groupBy("_block")).applyInArrow(
        score, StructType([*pages.schema.fields, StructField("score", DoubleType())])
    )


def fit(examples: DataFrame) -> Models:
    """Fit both models to all rows of ``examples`` (url, accepted) but one in five, on which
    the threshold is set where the two error rates have their least sum.

    Without examples of either kind the threshold is 0.
    """
    fold = F.pmod(F.xxhash64("url"), F.lit(5))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "url", 1 << 20):
            sequences, place, owner = _sequences(batch.column("url"))
            accepted = batch.column("accepted").to_numpy(zero_copy_only=False).astype(bool)[owner]
            for of, kinds in ((accepted, (1, 0)), (~accepted, (0, 1))):
                found, n = _distinct(sequences, place, of)
                yield pa.record_batch({"sequence": found, "good": n * kinds[0], "bad": n * kinds[1]})

    rows = examples.where(F.col("url").isNotNull()).select("url", "accepted")
    counted = rows.where(fold != 0).mapInArrow(count, "sequence long, good long, bad long")
    counts = materialize(counted.groupBy("sequence").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")), "url-sequences")
    step = F.round(F.col("score") / SCORE_STEP).cast("int")
    seen = with_scores(rows.where(fold == 0), counts).groupBy(step.alias("step")).agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")
    )
    steps = sorted(seen.collect())
    good, bad = (np.array([r[k] for r in steps], float) for k in (1, 2))
    if not len(steps) or not good.sum() or not bad.sum():
        return Models(counts, 0.0)
    # Threshold before step i: good URLs below it and bad ones from it on are errors.
    errors = np.append(0, np.cumsum(good)) / good.sum() + (bad.sum() - np.append(0, np.cumsum(bad))) / bad.sum()
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    edges = np.array([steps[0][0] - 1, *[r[0] for r in steps], steps[-1][0] + 1]) * SCORE_STEP
    # Midway between the two steps that the best place separates.
    place = best[len(best) // 2]
    return Models(counts, float(edges[place] + edges[place + 1]) / 2)


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``score``
    of every row of ``pages`` (page_id, url).

    A null or empty url that no rule covers is blocked.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    ruled = ruled.withColumn("ruled", verdict)
    models = fit(ruled.where(F.col("ruled").isNotNull()).select("url", (F.col("ruled") == "allow").alias("accepted")))
    likely = (F.length("url") > 0) & (F.col("score") >= models.threshold)
    return with_scores(ruled, models.counts).select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(likely, "allow").otherwise("block")).alias("verdict"), "score",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judge(read_table(spark, data_dir, "pages", ["page_id", "url"]), RULES)
