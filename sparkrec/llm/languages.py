"""Language of every word and document by a linear-chain conditional random field.

A word's scores come from its affixes, its inner letter n-grams and the word itself (the
lexicon); learned transitions say how readily a text switches language.  Words are labelled
by forward-backward over the whole text, so a text that mixes languages gets each of its
parts labelled, and a document takes the language with the largest share.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrec.llm.text import read_table, slices, words_of
from sparkrec.session import materialize

# Texts are worked on in runs of this many words at once; what one run says about the next
# is carried over, so the length changes the speed, not the result.
RUN_WORDS = 64
# Feature weights live in this many hashed slots.
SLOTS = 1 << 18
# The training sample: this many whole documents of each language, and of these the shortest
# that together have no more than SAMPLE_BYTES (but at least one).
SAMPLE_PER_LANGUAGE = 400
SAMPLE_BYTES = 4 << 20
# The sample is found by counting ids by this many leading bits of their hash.
HASH_BITS = 20
# Half of the sample is spliced: two texts take turns after this many words.
TURN_WORDS = 64
EPOCHS, STEP, DECAY = 15, 0.5, 1e-4
UNKNOWN = "und"
# Distinct words whose features are in memory at once.
WORDS_AT_ONCE = 10_000
# Documents whose language is less certain than this are rejected by ``keep_known``.
MIN_SCORE = 0.35


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # (SLOTS, languages)
    transitions: np.ndarray  # (languages, languages), log scores


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of all words in one array, and where each word's begin.

    A word is lower-cased and framed, so that n-grams at either end are affixes.  Features
    are the n-grams of 1 to 5 bytes and the whole word.
    """
    framed = pc.binary_join_element_wise("\x02", pc.utf8_lower(words), "\x03", "").cast(pa.large_string())
    _, offsets, data = framed.buffers()
    offsets = np.frombuffer(offsets, np.int64)[framed.offset : framed.offset + len(framed) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].astype(np.uint64)
    starts = offsets[:-1] - offsets[0]
    lengths = np.diff(offsets)
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    left = np.repeat(lengths, lengths) - place
    mixer, prime = np.uint64(0x9E3779B97F4A7C15), np.uint64(0x100000001B3)
    powers = np.cumprod(np.full(int(lengths.max(initial=1)), prime, np.uint64))
    whole = np.add.reduceat(data * powers[place], starts) if len(starts) else np.empty(0, np.uint64)
    keys, owners = [whole * np.uint64(31) + np.uint64(7)], [np.arange(len(starts))]
    owner = np.repeat(np.arange(len(starts)), lengths)
    gram = np.zeros(len(data), np.uint64)
    for n in range(1, 6):
        gram[: len(data) - n + 1] = gram[: len(data) - n + 1] * np.uint64(256) + data[n - 1 :]
        real = left >= n
        keys.append(gram[real] * np.uint64(8) + np.uint64(n))
        owners.append(owner[real])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    slots = ((np.concatenate(keys) * mixer) >> np.uint64(46)).astype(np.int32)[order]
    return slots, np.searchsorted(owners[order], np.arange(len(starts)))


def _emissions(weights: np.ndarray, slots: np.ndarray, begins: np.ndarray) -> np.ndarray:
    if not len(begins):
        return np.empty((0, weights.shape[1]), np.float32)
    return np.add.reduceat(weights[slots], begins, axis=0)


def _carried(emit: np.ndarray, real: np.ndarray, follows: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each run gets from the runs before it and behind it in the same text: (runs,
    languages) each, ones where there are none.

    The words of a run act on any such message as one matrix.  With these matrices the
    messages pass through a text run by run instead of word by word.
    """
    entry, end = np.ones_like(emit[0]), np.ones_like(emit[0])
    chained = np.flatnonzero(follows | np.append(follows[1:], False))
    if not len(chained):
        return entry, end
    through = np.eye(emit.shape[2], dtype=emit.dtype) * emit[0, chained, None, :]
    for t in range(1, len(emit)):
        step = (through.reshape(-1, len(move)) @ move).reshape(through.shape) * emit[t, chained, None, :]
        step /= step.sum(axis=(1, 2), keepdims=True)
        through = np.where(real[t, chained, None, None], step, through)
    # Runs are passed in order of their place in the text: all second runs, all third ones...
    later = np.flatnonzero(follows[chained])
    starts = np.maximum.accumulate(np.where(follows[chained], 0, np.arange(len(chained))))
    place = later - starts[later]
    order = np.argsort(place, kind="stable")
    levels = np.split(later[order], np.flatnonzero(np.diff(place[order])) + 1)
    for at in levels:
        passed = (entry[chained[at - 1], None, :] @ through[at - 1])[:, 0] @ move
        entry[chained[at]] = passed / passed.sum(axis=1, keepdims=True)
    for at in reversed(levels):
        passed = (through[at] @ end[chained[at], :, None])[..., 0] @ move.T
        end[chained[at - 1]] = passed / passed.sum(axis=1, keepdims=True)
    return entry, end


def _forward_backward(
    scores: np.ndarray, real: np.ndarray, follows: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Marginals (steps, runs, languages) and expected transitions (languages, languages).

    ``scores`` has the word scores (steps, runs, languages); ``real`` (steps, runs) is
    false behind a run's last word; ``follows`` (runs) marks the runs that go on with the
    text of the run before them, which is then full.
    """
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    entry, end = _carried(emit, real, follows, move)
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    back[-1] = end
    ahead[0] = emit[0] * entry
    ahead[0] /= ahead[0].sum(axis=1, keepdims=True)
    for t in range(1, len(emit)):
        ahead[t] = (ahead[t - 1] @ move) * emit[t]
        ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
    expected = np.zeros_like(move)
    for t in range(len(emit) - 1, 0, -1):
        following = emit[t] * back[t]
        before = following @ move.T
        inside = real[t][:, None]
        total = (ahead[t - 1] * before).sum(axis=1, keepdims=True)
        expected += (ahead[t - 1] * inside / total).T @ following * move
        back[t - 1] = np.where(inside, before / before.sum(axis=1, keepdims=True), 1)
    later = np.flatnonzero(follows)
    following = emit[0, later] * back[0, later]
    total = (ahead[-1, later - 1] * (following @ move.T)).sum(axis=1, keepdims=True)
    expected += (ahead[-1, later - 1] / total).T @ following * move
    both = ahead * back
    return both / both.sum(axis=2, keepdims=True), expected


class Runs(NamedTuple):
    """Where the words of some texts stand when these are laid out in runs."""

    run: np.ndarray  # of each word
    step: np.ndarray  # of each word
    real: np.ndarray  # (RUN_WORDS, runs)
    follows: np.ndarray  # (runs)

    def marginals(self, scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probabilities from the word scores, and the expected transitions."""
        laid = np.zeros((*self.real.shape, scores.shape[1]), np.float32)
        laid[self.step, self.run] = scores
        chances, expected = _forward_backward(laid, self.real, self.follows, transitions)
        return chances[self.step, self.run], expected


def _runs(counts: np.ndarray) -> Runs:
    """Runs of texts with these numbers of words."""
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    runs = -(-counts // RUN_WORDS)
    first = np.cumsum(runs) - runs
    run, step = np.repeat(first, counts) + place // RUN_WORDS, place % RUN_WORDS
    real, follows = np.zeros((RUN_WORDS, int(runs.sum())), bool), np.ones(int(runs.sum()), bool)
    real[step, run], follows[first[runs > 0]] = True, False
    return Runs(run, step, real, follows)


def _spliced(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the words of these texts in which every other pair of texts has become one
    that takes turns between both, and the number of words of the resulting texts."""
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    mixed = text // 2 % 2 == 0
    chain = np.where(mixed, text - text % 2, text)
    order = np.lexsort((place, text, np.where(mixed, place // TURN_WORDS, 0), chain))
    return order, np.bincount(chain, minlength=len(counts))


def fit(samples: list[tuple[str, str]]) -> Model:
    """Fit word weights and transitions to (language, text) pairs by Adagrad on the
    likelihood.  All words of the texts count; half of the texts are spliced, so that the
    transitions are learned from texts that switch.
    """
    languages = sorted({lang for lang, _ in samples})
    n = len(languages)
    code = {lang: i for i, lang in enumerate(languages)}
    flat, counts = words_of(pa.array([text for _, text in samples], pa.string()))
    coded = flat.dictionary_encode()
    order, counts_spliced = _spliced(counts)
    at = coded.indices.to_numpy()[order]
    right = np.repeat(np.array([code[lang] for lang, _ in samples], int), counts)[order]
    runs = _runs(counts_spliced)
    starts = range(0, len(coded.dictionary), WORDS_AT_ONCE)
    features = [word_features(coded.dictionary.slice(k, WORDS_AT_ONCE)) for k in starts]
    weights, moves = np.zeros((SLOTS, n), np.float32), np.zeros((n, n), np.float32)
    seen_w, seen_m = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    text = np.repeat(np.arange(len(counts)), counts_spliced)
    inside = text[1:] == text[:-1]
    observed = np.zeros((n, n), np.float32)
    np.add.at(observed, (right[:-1][inside], right[1:][inside]), 1)
    for _ in range(EPOCHS if len(at) else 0):
        marginals, expected = runs.marginals(np.concatenate([_emissions(weights, *part) for part in features])[at], moves)
        miss = -marginals
        miss[np.arange(len(right)), right] += 1
        by_word = np.stack([np.bincount(at, miss[:, k], len(coded.dictionary)) for k in range(n)], axis=1)
        slope = np.zeros((SLOTS, n))
        for start, (slots, begins) in zip(starts, features):
            owner = np.repeat(np.arange(start, start + len(begins)), np.diff(np.append(begins, len(slots))))
            for k in range(n):
                slope[:, k] += np.bincount(slots, by_word[owner, k], SLOTS)
        slope = slope / len(at) - DECAY * weights
        seen_w += slope**2
        weights += (STEP * slope / np.sqrt(seen_w)).astype(np.float32) * (slope != 0)
        slope = (observed - expected) / len(at) - DECAY * moves
        seen_m += slope**2
        moves += (STEP * slope / np.sqrt(seen_m)).astype(np.float32)
    return Model(languages, weights, moves)


def label_words(texts: pa.Array, model: Model) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of the texts, each text's number of words, and each word's probability for
    each language."""
    flat, counts = words_of(texts)
    coded = flat.dictionary_encode()
    parts = [coded.dictionary.slice(k, WORDS_AT_ONCE) for k in range(0, len(coded.dictionary), WORDS_AT_ONCE)]
    emissions = np.concatenate([_emissions(model.weights, *word_features(p)) for p in parts or [coded.dictionary]])
    if not len(flat):
        return coded, counts, np.empty((0, len(model.languages)), np.float32)
    return coded, counts, _runs(counts).marginals(emissions[coded.indices.to_numpy()], model.transitions)[0]


def _document_shares(texts: pa.Array, model: Model) -> np.ndarray:
    """Mean word probability of each language over the words that have a letter; 0 if none."""
    coded, counts, chances = label_words(texts, model)
    lettered = pc.match_substring_regex(coded.dictionary, r"\p{L}").to_numpy(zero_copy_only=False)[coded.indices.to_numpy()]
    owner = np.repeat(np.arange(len(counts)), counts)[lettered]
    total = np.bincount(owner, minlength=len(counts))
    sums = np.stack([np.bincount(owner, chances[lettered, k], len(counts)) for k in range(chances.shape[1])], axis=1)
    return sums / np.maximum(total, 1)[:, None]


def predict(docs: DataFrame, model: Model, text: str = "text", prefix: str = "") -> DataFrame:
    """``docs`` with its text replaced by ``lang_pred`` and ``score``, the share of the
    predicted language in the text.  Texts that are null or have no letter get ``und`` and 0.
    Columns of these two names are replaced."""
    others = [c for c in docs.columns if c not in (text, "lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in slices(batches, text, (16 << 20) // max(4, len(model.languages))):
            shares = np.zeros((batch.num_rows, 1)) if not model.languages else _document_shares(batch.column(text), model)
            best, score = shares.argmax(axis=1), shares.max(axis=1)
            best[score == 0] = len(model.languages)
            made = [pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1.0))]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], *made], [*others, "lang_pred", "score"])

    return docs.mapInArrow(run, docs.select(*others).schema.add("lang_pred", "string").add("score", "double"))


def held_out(doc_id: Column) -> Column:
    """One document in five, by its id, is never learned from; nor is one without id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0


def training_sample(docs: DataFrame) -> list[tuple[str, str]]:
    """Language and whole text of SAMPLE_PER_LANGUAGE documents of each language, chosen by a
    hash of their id, as far as SAMPLE_BYTES allows.

    Hashes are first counted by range, so that only those up to the range that completes the
    sample are ever sorted.  Rows that repeat an id count one by one.
    """
    order = F.xxhash64("doc_id")
    labelled = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull())
    part = F.shiftright(order, 64 - HASH_BITS)
    counted = labelled.groupBy("lang", part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("lang").orderBy("part")) - F.col("n")
    needed = counted.withColumn("before", before).where(F.col("before") < SAMPLE_PER_LANGUAGE)
    last = materialize(needed.groupBy("lang").agg(F.max("part").alias("last")), "language-sample")
    by_hash, by_size = Window.partitionBy("lang").orderBy("order", "text"), Window.partitionBy("lang").orderBy("bytes", "order", "text")
    rows = (
        labelled.join(last, "lang").where((part <= F.col("last")) & F.col("text").isNotNull())
        .select("lang", order.alias("order"), "text", F.octet_length("text").cast("long").alias("bytes"))
        .withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= SAMPLE_PER_LANGUAGE)
        .withColumn("rank", F.row_number().over(by_size)).withColumn("total", F.sum("bytes").over(by_size.rowsBetween(Window.unboundedPreceding, 0)))
        .where((F.col("total") <= SAMPLE_BYTES) | (F.col("rank") == 1))
        .select("lang", "text", F.xxhash64("order", "lang").alias("shuffled"))
    )
    return [(r.lang, r.text) for r in sorted(rows.collect(), key=lambda r: (r.shuffled, r.lang, r.text))]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labels of four in five."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    model = fit(training_sample(docs))
    return predict(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "lang_pred", "score"
    )


def keep_known(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language is certain enough (MIN_SCORE); a missing ``lang``
    becomes the predicted one.  Learns from the rows that have a ``lang``; where none has,
    nothing can be judged and all rows stay."""
    model = fit(training_sample(docs))
    if not model.languages:
        return docs
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").alias("body"))
    known = predict(packed, model, "body").where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_SCORE))
    lang = F.coalesce("row.lang", "lang_pred").alias("lang")
    return known.select(*[lang if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])
