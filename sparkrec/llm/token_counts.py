"""Token counts of documents under a unigram model, without producing the tokens.

The distinct words of a batch are taken in order, which is a depth-first walk of their
trie: the best score and token count of every prefix are computed once and stay in place
for all words that share it.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sparkrec.llm.text import read_table, slices, words_of

WORD_START = "▁"
# A character outside the vocabulary scores this much less than the rarest piece, and takes
# one token for each of its bytes.
UNKNOWN_PENALTY = 10.0
# Words that are split at once to count pieces.
WORDS_AT_ONCE = 50_000


class Vocabulary(NamedTuple):
    scores: dict[str, float]
    longest: int
    unknown: float


def piece_counts(docs: DataFrame, model_file: str) -> dict[int, int]:
    """How often each piece occurs in all texts, as the model itself splits their words."""
    shared = docs.sparkSession.sparkContext.broadcast(SentencePieceProcessor(model_file=model_file).serialized_model_proto())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_proto=shared.value)
        counts = np.zeros(model.get_piece_size(), np.int64)
        for batch in slices(batches, "text"):
            words, times = words_of(batch.column("text"))[0].value_counts().flatten()
            for at in range(0, len(words), WORDS_AT_ONCE):
                ids = model.encode(words.slice(at, WORDS_AT_ONCE).to_pylist(), num_threads=1)
                weights = np.repeat(times.slice(at, WORDS_AT_ONCE).to_numpy(), list(map(len, ids)))
                np.add.at(counts, np.fromiter(chain.from_iterable(ids), np.int64, len(weights)), weights)
        used = np.flatnonzero(counts)
        yield pa.record_batch({"piece": used, "n": counts[used]})

    # One row for each piece of the vocabulary at most.
    rows = docs.select("text").mapInArrow(run, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    return {r.piece: r.n for r in rows}


def corpus_vocabulary(docs: DataFrame, model_file: str) -> Vocabulary:
    """The pieces of a SentencePiece model, without its single bytes and control pieces, with
    their log-probabilities in ``docs``; each piece counts once more than it occurs."""
    model, counts = SentencePieceProcessor(model_file=model_file), piece_counts(docs, model_file)
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    total = sum(counts.get(i, 0) + 1 for i in pieces)
    scores = {model.id_to_piece(i): math.log((counts.get(i, 0) + 1) / total) for i in pieces}
    return Vocabulary(scores, max(map(len, scores)), min(scores.values()) - UNKNOWN_PENALTY)


def count_tokens(words: list[str], vocabulary: Vocabulary) -> list[int]:
    """Tokens in the likeliest segmentation of each word, for distinct words in ascending
    order.  Of equally likely ones, that with the longest last token counts."""
    scores, longest, unknown = vocabulary
    best, tokens, last, out = [0.0], [0], "", []
    for word in words:
        word = WORD_START + word
        shared = 0
        for a, b in zip(last, word):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            top, number = -math.inf, 0
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None and best[start] + score > top:
                    top, number = best[start] + score, tokens[start] + 1
            if word[end - 1] not in scores and best[end - 1] + unknown > top:
                top, number = best[end - 1] + unknown, tokens[end - 1] + len(word[end - 1].encode())
            best.append(top)
            tokens.append(number)
        last = word
        out.append(tokens[-1])
    return out


def with_token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every document; both 0 for a null text.

    The pieces' scores are learned from all of ``docs``.  An empty table gives an empty one;
    repeated rows count each time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(corpus_vocabulary(docs, model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 24 << 20):
            flat, counts = words_of(batch.column("text"))
            coded = flat.dictionary_encode()
            words = coded.dictionary.to_pylist()
            order = sorted(range(len(words)), key=words.__getitem__)
            tokens = np.zeros(len(words) + 1, np.int64)
            tokens[order] = count_tokens([words[k] for k in order], shared.value)
            upto = np.concatenate([[0], np.cumsum(tokens[coded.indices.to_numpy()])])
            ends = np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(upto[ends] - upto[ends - counts])],
                ["doc_id", "n_words", "n_tokens"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Token counts of all documents.  The vocabulary defaults to ``piece_bpe_32k.model`` in
    the folder that TOKENIZER_DIR names."""
    file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return with_token_counts(read_table(spark, data_dir, "documents", ["doc_id", "text"]), file)
