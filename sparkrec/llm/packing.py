"""Pack tokenized documents into training sequences of related text.

All documents are put in an order by the rarest ids that they share with others, so that
related ones meet wherever they lie in the input, and the order is cut into shards.  Each
shard has a BM25 inverted index over token ids, weighted by document frequencies of the
whole corpus.  A seed document opens a sequence, the index returns its
best unused neighbours, and they fill the sequence; what does not fit opens the next one.
"""

from __future__ import annotations

import json
import os
import re
import string
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from sparkrec.llm.text import read_table, slices, words_of
from sparkrec.session import materialize

SEQUENCE_TOKENS = 4096
# Appended to every document.
END_ID = 2
# Tokens of a shard; with its index it takes some 50 MB of a worker.
SHARD_TOKENS = 1 << 19
K1, B = 1.2, 0.75
# Documents are ordered by this many of their rarest shared ids.
KEY_IDS = 8
# Words whose ids a worker remembers.
REMEMBERED_WORDS = 250_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Corpus(NamedTuple):
    """Number of documents, mean tokens of a document, and documents that hold each id."""

    documents: int
    mean_tokens: float
    frequencies: np.ndarray


class Encoder:
    """Ids of words.  A worker keeps the encoder that it was sent, so the first
    REMEMBERED_WORDS words that it meets, among them the frequent ones, are encoded once.

    The tokenizer must ignore case, treat white space as a boundary and keep letters apart
    from other characters.  Then a word without the punctuation that follows it, in lower
    case, stands for many, and a word of lower-case ASCII letters needs no normalizing and no
    further splitting.  Such words are encoded many at a time: the last token of each has the
    end-of-word suffix.

    A text that spells out a special token gets that token's id, as the tokenizer gives it, or
    with ``special_as_text`` the ids of the characters.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        parts = json.loads(tokenizer_json)
        special = [] if special_as_text else [re.escape(token["content"]) for token in parts["added_tokens"]]
        self.special = "|".join(special)
        self.whole = Tokenizer.from_str(tokenizer_json)
        self.full, self.letters = (Tokenizer.from_str(json.dumps(parts | {"added_tokens": []})) for _ in range(2))
        self.letters.normalizer, self.letters.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.WhitespaceSplit()
        suffix = self.full.model.end_of_word_suffix
        if not suffix:
            raise ValueError("the tokenizer has no end-of-word suffix")
        self.final = np.zeros(self.full.get_vocab_size(), bool)
        self.final[[i for token, i in self.full.get_vocab().items() if token.endswith(suffix)]] = True
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _letter_words(self, words: pa.StringArray) -> pa.BinaryArray:
        """Ids of words of lower-case ASCII letters."""
        lots = pa.ListArray.from_arrays(pa.array([*range(0, len(words), 100), len(words)], pa.int32()), words)
        joined = self.letters.encode_batch_fast(pc.binary_join(lots, "\n").to_pylist(), add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, "<u4"), *(np.array(e.ids, "<u4") for e in joined)])
        return _binary(np.append(0, np.flatnonzero(self.final[ids]) + 1) * 4, pa.py_buffer(ids))

    def _distinct(self, words: pa.StringArray) -> pa.BinaryArray:
        new = words.filter(pc.is_null(pc.index_in(words, self.words)))
        plain = pc.and_(pc.string_is_ascii(new), pc.utf8_is_alpha(new))
        letters, others = new.filter(plain), new.filter(pc.invert(plain))
        coded = self.full.encode_batch_fast(others.to_pylist(), add_special_tokens=False)
        coded = pa.array([np.array(e.ids, "<u4").tobytes() for e in coded], pa.binary())
        known = pa.concat_arrays([self.words, letters, others])
        ids = pa.concat_arrays([self.ids, self._letter_words(letters), coded])
        if len(self.words) < REMEMBERED_WORDS:
            self.words, self.ids = known, ids
        return ids.take(pc.index_in(words, known))

    def encode(self, words: pa.StringArray) -> pa.BinaryArray:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        if self.special:
            special = pc.match_substring_regex(words, self.special)
            if pc.any(special).as_py():
                coded = self.whole.encode_batch_fast(words.filter(special).to_pylist(), add_special_tokens=False)
                found = [self._encode_text(words.filter(pc.invert(special))), pa.array([np.array(e.ids, "<u4").tobytes() for e in coded], pa.binary())]
                order = np.argsort(special.to_numpy(zero_copy_only=False), kind="stable")
                return pa.concat_arrays(found).take(pa.array(np.argsort(order)))
        return self._encode_text(words)

    def _encode_text(self, words: pa.StringArray) -> pa.BinaryArray:
        words = pc.if_else(pc.string_is_ascii(words), pc.ascii_lower(words), words)
        stems = pc.ascii_rtrim(words, string.punctuation)
        cut = pc.binary_length(pc.if_else(pc.utf8_is_alpha(stems), stems, words)).to_numpy()
        # Each word becomes two parts that lie next to each other: its stem, and what follows.
        starts = _offsets(words)
        bounds = np.repeat(starts, 2)[:-1]
        bounds[1::2] += cut
        parts = pa.StringArray.from_buffers(2 * len(words), pa.py_buffer(bounds), words.buffers()[2]).dictionary_encode()
        ids = self._distinct(parts.dictionary).take(parts.indices)
        return _binary(_offsets(ids)[::2], ids.buffers()[2])


def _offsets(values: pa.StringArray | pa.BinaryArray) -> np.ndarray:
    if not len(values):
        return np.zeros(1, np.int32)
    return np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1]


def _binary(offsets: np.ndarray, data: pa.Buffer) -> pa.BinaryArray:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), data])


def _encode(texts: pa.Array, encoder: Encoder) -> pa.BinaryArray:
    """Each text's ids and END_ID, as little-endian unsigned 32-bit integers."""
    flat, counts = words_of(texts)
    coded = flat.dictionary_encode()
    words = pa.concat_arrays([encoder.encode(coded.dictionary), pa.array([np.array([END_ID], "<u4").tobytes()])])
    # The end of each text counts as one more word.
    after = np.cumsum(counts + 1)
    codes = np.full(len(flat) + len(counts), len(words) - 1)
    inside = np.ones(len(codes), bool)
    inside[after - 1] = False
    codes[inside] = coded.indices.to_numpy()
    ids = words.take(pa.array(codes))
    return _binary(_offsets(ids)[np.append(0, after)], ids.buffers()[2])


def tokenize(docs: DataFrame, tokenizer_file: str, special_as_text: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (binary, 32 bits each) of every document; null text is empty."""
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(Encoder(f.read(), special_as_text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in slices(batches, "text"):
            ids = _encode(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def corpus_statistics(tokenized: DataFrame) -> Corpus:
    """Counts over all documents; what reaches the driver is one row for each id in use."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holds, documents, tokens = np.zeros(0, np.int64), 0, 0
        for batch in batches:
            for ids in batch.column("ids"):
                found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4")) > 0
                if len(found) > len(holds):
                    holds = np.pad(holds, (0, len(found) - len(holds)))
                holds[: len(found)] += found
                documents, tokens = documents + 1, tokens + ids.as_buffer().size // 4
        used = np.flatnonzero(holds)
        yield pa.record_batch({"id": np.append(used, [-1, -2]), "n": np.append(holds[used], [documents, tokens])})

    counts = tokenized.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    n = dict(zip(counts["id"], counts["n"]))
    documents, tokens = int(n.pop(-1, 0)), int(n.pop(-2, 0))
    frequencies = np.zeros(max(n, default=0) + 1, np.int64)
    frequencies[list(n)] = list(n.values())
    return Corpus(documents, tokens / max(documents, 1), frequencies)


def rarity(corpus: Corpus) -> np.ndarray:
    """Place of each id from rare to frequent, from 1.  It is 0 for ids that don't relate
    documents: those with no positive weight, and those in too few documents to fill a sequence."""
    df = corpus.frequencies
    least = max(2, min(SEQUENCE_TOKENS / max(corpus.mean_tokens, 1), corpus.documents / 2))
    place = np.zeros(len(df), np.int64)
    place[np.argsort(df, kind="stable")] = np.arange(1, len(df) + 1)
    return np.where((df >= least) & (2 * df < corpus.documents), place, 0)


def by_content(tokenized: DataFrame, corpus: Broadcast[Corpus]) -> DataFrame:
    """``tokenized`` in partitions and an order that bring together documents with the same
    rarest shared ids.  Many documents with the same ones may fill several partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = rarity(corpus.value)
        for batch in batches:
            found = (np.unique(places[np.frombuffer(ids.as_buffer(), "<u4")]) for ids in batch.column("ids"))
            keys = [f[f > 0][:KEY_IDS].astype(">u4").tobytes() for f in found]
            yield batch.append_column("key", pa.array(keys, pa.binary()))

    keyed = tokenized.mapInArrow(run, "doc_id long, ids binary, key binary").withColumn("row", F.monotonically_increasing_id())
    return keyed.repartitionByRange("key", "row").sortWithinPartitions("key", "row").select("doc_id", "ids")


class Index:
    """BM25 inverted index of one shard.  Ids found in more than half of all documents have
    no positive weight and are left out."""

    def __init__(self, documents: list[np.ndarray], corpus: Corpus):
        df = corpus.frequencies
        weight = np.log((corpus.documents - df + 0.5) / (df + 0.5))
        lengths = np.array([len(d) for d in documents])
        owner, ids = np.repeat(np.arange(len(documents)), lengths), np.concatenate(documents).astype(np.int64)
        useful = weight[ids] > 0
        keys, tf = np.unique(ids[useful] * len(documents) + owner[useful], return_counts=True)
        ids, self.owner = np.divmod(keys, len(documents))
        norm = K1 * (1 - B + B * lengths / corpus.mean_tokens)
        self.score = weight[ids] * tf * (K1 + 1) / (tf + norm[self.owner])
        # Postings of an id lie together; those of a document are found through by_owner.
        self.first = np.searchsorted(ids, np.arange(len(df) + 1))
        self.by_owner = ids[np.argsort(self.owner, kind="stable")]
        self.owned = np.searchsorted(np.sort(self.owner), np.arange(len(documents) + 1))
        self.size = len(documents)

    def scores(self, seed: int) -> np.ndarray:
        """BM25 score of every document of the shard for the seed's distinct ids."""
        ids = self.by_owner[self.owned[seed] : self.owned[seed + 1]]
        begin, count = self.first[ids], self.first[ids + 1] - self.first[ids]
        at = np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())
        return np.bincount(self.owner[at], self.score[at], self.size)


def fill(documents: list[np.ndarray], corpus: Corpus, last: bool) -> tuple[list[tuple[int, int, int, int, int]], list[tuple[int, int]]]:
    """Pack one shard: pieces (document, start, length, sequence, offset), and the documents
    with their first unpacked token that are left for the next shard.

    All sequences are full.  In the last shard the rest goes into sequences whose lengths
    are powers of two, which need no padding either.
    """
    index, pieces = Index(documents, corpus), []
    remaining = sum(len(d) for d in documents)
    unused = np.ones(len(documents), bool)
    sequence, seed, start = 0, 0, 0
    while remaining and (last or remaining >= SEQUENCE_TOKENS):
        room = size = min(SEQUENCE_TOKENS, 1 << (remaining.bit_length() - 1))
        if start == 0:
            seed = int(np.argmax(unused))
        scores, current = None, seed
        while room:
            unused[current] = False
            length = min(room, len(documents[current]) - start)
            pieces.append((current, start, length, sequence, size - room))
            room, start = room - length, start + length
            if start < len(documents[current]):
                seed = current
                break
            start = 0
            if room:
                if scores is None:
                    scores = index.scores(seed)
                # Without a neighbour that shares an id, the first unused document follows.
                current = int(np.argmax(np.where(unused, scores, -1)))
        sequence, remaining = sequence + 1, remaining - size
    left = [(int(d), 0) for d in np.flatnonzero(unused)]
    return pieces, [(seed, start), *left] if start else left


def pack(docs: DataFrame, tokenizer_file: str, special_as_text: bool = False) -> DataFrame:
    """One row per piece of a document: where it starts in the document's ids, its length
    and checksum, and its place in a sequence of at most SEQUENCE_TOKENS ids.

    Needs doc_id and text.  Every id lies in exactly one piece.  A null text is an empty
    document, which is its end id only; repeated rows are packed each for itself.  With
    ``special_as_text``, texts that spell out a special token don't get its id.
    """
    tokenized = materialize(tokenize(docs, tokenizer_file, special_as_text), "tokenized")
    shared = docs.sparkSession.sparkContext.broadcast(corpus_statistics(tokenized))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, sequence = shared.value, TaskContext.get().partitionId() << 32
        # doc_id, ids and first unpacked token of each document in hand
        held: list[tuple[int | None, np.ndarray, int]] = []

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal held, sequence
            pieces, left = fill([ids[start:] for _, ids, start in held], corpus, last)
            rows = []
            for d, start, length, at, offset in pieces:
                doc_id, ids, before = held[d]
                start += before
                crc = zlib.crc32(ids[start : start + length].tobytes())
                rows.append((doc_id, start, length, crc, len(ids), sequence + at, offset))
            sequence += pieces[-1][3] + 1 if pieces else 0
            held = [(held[d][0], held[d][1], held[d][2] + start) for d, start in left]
            names = [field.split()[0] for field in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(names))], names)

        tokens = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                held.append((doc_id, np.frombuffer(ids.as_py(), "<u4"), 0))
                tokens += len(held[-1][1])
                if tokens >= SHARD_TOKENS:
                    yield packed(last=False)
                    tokens = sum(len(ids) - start for _, ids, start in held)
        if held:
            yield packed(last=True)

    return by_content(tokenized, shared).mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into sequences.  The tokenizer file defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, data_dir, "documents", ["doc_id", "text"]), file)
