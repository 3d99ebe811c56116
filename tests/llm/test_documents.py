"""Corpus operators on small invented texts, against brute force, with odd rows: null and
empty texts, repeated rows, empty tables and columns whose names the operators use inside."""

from __future__ import annotations

import collections
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from sparkrec.llm import languages, licenses, mixing, packing, quality, simhash, token_counts
from sparkrec.operators import components
from sparkrec.session import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size long, row string"


def _texts(n: int, seed: int = 3) -> list[str]:
    rng = random.Random(seed)
    syllables = ["ka", "to", "mi", "ren", "sol", "vu", "dra", "pel"]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(300)]
    return [" ".join(rng.choices(words, k=rng.randint(60, 200))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = _texts(40)
    texts += [texts[0], texts[1] + " end", None, "", " \t\n", "one", "a b a b a b a b", "x\ny\nx\nx", "%%% ### the", "word " * 5000, "É È\x1c tail"]
    rows = [(i, t, "en", f"s{i % 4}" if i % 7 else None, 1, "r") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], rows[3], (None, "without id", None, None, None, None)], SCHEMA)


def _count_windows(text: str) -> tuple[int, int]:
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = collections.Counter(windows)
    return len(words), len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)})


def test_quality_counts_equal_brute_force(docs):
    for r in quality.judge(docs, keep=("doc_id", "text")).collect():
        text = r.text or ""
        lines = [line for line in text.split("\n") if WORD.search(line)]
        n_words, repeated = _count_windows(text)
        assert (r.n_words, r.n_repeat_words) == (n_words, repeated)
        assert r.word_chars == sum(map(len, WORD.findall(text)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (n_words < 50 or 100 * repeated > 50 * n_words)
        assert not (r.base_failed and r.kept)


def test_repeats_are_exact_in_long_texts(spark):
    # Only the last three words occur twice.
    numbers = F.transform(F.sequence(F.lit(1), F.lit(6_000_000)), lambda i: i.cast("string"))
    text = F.concat(F.array_join(numbers, " "), F.lit(" 7 8 9"))
    assert quality.measure(spark.range(1).select(F.col("id").alias("doc_id"), text.alias("text"))).first().n_repeat_words == 6


def test_quality_filter_keeps_columns(docs):
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_languages_without_a_word_list_are_kept(spark):
    rng = random.Random(4)
    russian = "это был тихий вечер когда старый рыбак вернулся домой и рассказал детям про далёкое море".split()
    text = " ".join(rng.choices(russian, k=80))
    docs = spark.createDataFrame([(1, text, "ru"), (2, text, None), (3, text, "en"), (4, text, "en-GB")], "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == {1, 2}


def _fingerprint(text: str) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_brute_force(docs):
    for r in docs.select("text").distinct().collect():
        assert simhash.fingerprint(r.text) % (1 << 64) == _fingerprint(r.text)


def test_links_connect_what_brute_force_connects(spark):
    rng = random.Random(5)
    # A crowd around one value needs the blocks; single values stay alone.
    crowd = [0x0F0F0F0F12345678 ^ sum(1 << b for b in rng.sample(range(20), rng.randint(0, 4))) for _ in range(400)]
    values = sorted({*crowd, *(rng.getrandbits(63) for _ in range(200))})
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [(r.a, r.b) for r in simhash.fingerprint_links(prints).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)

    def groups(pairs):
        parent = {v: v for v in values}

        def root(v):
            while parent[v] != v:
                v = parent[v]
            return v

        for a, b in pairs:
            parent[max(root(a), root(b))] = min(root(a), root(b))
        return [root(v) for v in values]

    everything = [(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if (a ^ b).bit_count() <= 3]
    assert groups(links) == groups(everything)


def test_one_of_each_group_stays(docs):
    kept = simhash.drop_near_duplicates(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    assert ids.count(3) == 1 and 0 in ids and 40 not in ids
    named = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert named[40] == 0 and named[42] == named[43] == named[44] == 42
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_broadcast_no_table(spark, monkeypatch):
    # Even tables that look small enough: they are many times larger in memory.
    plans = []

    def recorded(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, purpose)

    for module in (simhash, components):
        monkeypatch.setattr(module, "materialize", recorded)
    docs = spark.createDataFrame([(i, f"one two three four {i // 2}") for i in range(20)], "doc_id long, text string")
    for found in (simhash.near_duplicates(docs), simhash.drop_near_duplicates(docs)):
        recorded(found, "found")
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not [plan for plan in plans if "Broadcast" in plan]


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 9), "en", [None, "a", "b", "c"][min(i % 8, 3)], 0, "") for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    sized = mixing.sizes(docs)
    plan = {r.source: r for r in mixing.thresholds(sized).collect()}
    total = sum(r.source_size for r in plan.values())
    assert sum(r.target for r in plan.values()) == pytest.approx(1.5 * total)
    # a weighs 5, b 2, c 1 and null 5: small sources stop at twice their size.
    assert all(r.target <= 2 * r.source_size + 1e-6 for r in plan.values())
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    for source, r in plan.items():
        assert abs(taken[source] - r.target) <= 9
    assert max(r["count"] for r in mixed.groupBy("doc_id").count().collect()) <= 2
    assert mixing.mix(docs.limit(0)).count() == 0


def test_words_are_encoded_as_in_their_text():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, encoding="utf-8") as f:
        encoder = packing.Encoder(f.read())
    texts = [
        "Don't. STOP!! it'S 3.14, a1.", "É«foo». J\u030c. \u0130stanbul. e\u0301. ΑΣ!", "<|endoftext|> x", "日本。 ok.", None, "",
        "a<|endoftext|>.b <|ENDOFTEXT|> <|startoftext|>", "a" * 5000 + ".", "x\u0000y. \x1c z.\u00a0w.", "WE'LL. we'll- I'D '", *_texts(3), *_texts(3),
    ]
    tokenizer = Tokenizer.from_file(file)

    def expected_ids() -> list[bytes]:
        return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID], "<u4").tobytes() for t in texts]

    expected = expected_ids()
    # The second time all words are remembered.
    for _ in range(2):
        assert packing._encode(pa.array(texts), encoder).to_pylist() == expected
    assert packing._encode(pa.array(["skipped", *texts]).slice(1), encoder).to_pylist() == expected
    tokenizer.encode_special_tokens = True
    with open(file, encoding="utf-8") as f:
        as_text = packing.Encoder(f.read(), special_as_text=True)
    assert packing._encode(pa.array(texts), as_text).to_pylist() == expected_ids() != expected


def test_sequences_hold_every_id_once(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = {r.doc_id: r.text for r in docs.collect()}
    pieces = sorted(packing.pack(docs, file).collect(), key=lambda r: (r.sequence_id, r.offset))
    by_doc, lengths = collections.defaultdict(list), collections.Counter()
    for p in pieces:
        assert p.offset == lengths[p.sequence_id]
        lengths[p.sequence_id] += p.length
        by_doc[p.doc_id].append(p)
    assert all(n & (n - 1) == 0 and n <= 4096 for n in lengths.values())
    for doc_id, found in by_doc.items():
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        copies = 3 if doc_id == 3 else 1
        assert sum(p.length for p in found) == copies * len(ids)
        for p in found:
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    assert packing.pack(docs.limit(0), file).count() == 0


def test_related_documents_meet_from_anywhere(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 1 << 14)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(file), random.Random(8)
    suffix = tokenizer.model.end_of_word_suffix
    words = sorted(w for w in (t.removesuffix(suffix) for t in tokenizer.get_vocab() if t.endswith(suffix)) if re.fullmatch("[a-z]{5,}", w))
    rng.shuffle(words)
    # Made-up texts on 24 subjects, each with 20 words of its own; those on one subject lie far apart.
    subjects = [words[500 + 20 * k : 520 + 20 * k] for k in range(24)]
    rows = [(i, " ".join(rng.choices(words[:500], k=400) + rng.choices(subjects[i % 24], k=100))) for i in range(24 * 16)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string").repartition(8), file).collect()
    by_sequence = collections.defaultdict(list)
    for p in pieces:
        by_sequence[p.sequence_id].append(p.doc_id % 24)
    together = sum(collections.Counter(s).most_common(1)[0][1] for s in by_sequence.values())
    assert together > len(pieces) / 2


def test_token_counts_equal_unigram_tokenizer(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = token_counts.corpus_vocabulary(docs, file)
    model = SentencePieceProcessor(model_file=file)
    seen = collections.Counter(p for r in docs.collect() for w in WORD.findall(r.text or "") for p in model.encode(w, out_type=str))
    assert seen.total() > 20_000
    total = sum(seen[p] + 1 for p in vocabulary.scores)
    assert all(math.isclose(score, math.log((seen[p] + 1) / total)) for p, score in vocabulary.scores.items())
    pieces = [("<unk>", 0.0), *vocabulary.scores.items(), *((f"<0x{b:02X}>", vocabulary.unknown) for b in range(256))]
    whole = Tokenizer(models.Unigram(pieces, 0, True))
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in token_counts.with_token_counts(docs, file).collect():
        assert r.n_tokens == sum(len(whole.encode("▁" + w).ids) for w in WORD.findall(texts[r.doc_id] or ""))
    assert token_counts.with_token_counts(docs.limit(0), file).count() == 0


def test_switched_text_is_labelled_by_part():
    # Two made-up languages with syllables of their own.
    rng = random.Random(1)
    parts = {"aa": ["bal", "dor", "gim"], "zz": ["xu", "qui", "zhe"]}

    def text(lang, n=40):
        return " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))

    model = languages.fit([(lang, text(lang)) for _ in range(60) for lang in parts])
    _, counts, chances = languages.label_words(pa.array([text("aa") + " " + text("zz"), None, ""]), model)
    assert counts.tolist() == [80, 0, 0]
    assert (chances[:35, 0] > 0.5).all() and (chances[45:, 1] > 0.5).all()


def test_word_chances_equal_the_sum_over_all_labellings(monkeypatch):
    # Texts longer than a run, as long as one, shorter, and empty.
    monkeypatch.setattr(languages, "RUN_WORDS", 3)
    rng = np.random.default_rng(5)
    counts, n = np.array([8, 3, 0, 1, 7, 4]), 3
    scores, moves = rng.normal(size=(counts.sum(), n)).astype(np.float32), rng.normal(size=(n, n)).astype(np.float32)
    chances, switches = languages._runs(counts).marginals(scores, moves)
    want, expected = np.zeros_like(scores, float), np.zeros((n, n))
    for end, count in zip(np.cumsum(counts), counts):
        emit = scores[end - count : end].astype(float)
        paths = np.array(list(itertools.product(range(n), repeat=int(count))), int).reshape(n**count, count)
        weight = np.exp(emit[np.arange(count), paths].sum(axis=1) + moves[paths[:, :-1], paths[:, 1:]].sum(axis=1))
        weight /= weight.sum()
        for t in range(count):
            want[end - count + t] = np.bincount(paths[:, t], weight, n)
            if t:
                np.add.at(expected, (paths[:, t - 1], paths[:, t]), weight)
    assert np.allclose(chances, want, atol=1e-5) and np.allclose(switches, expected, atol=1e-4)


def test_language_sample_has_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(languages, "SAMPLE_PER_LANGUAGE", 5)
    monkeypatch.setattr(languages, "SAMPLE_BYTES", 1000)
    rows = [(i, f"word{i} " * (400 if lang == "long" else 1 + i % 3), lang) for i in range(300) for lang in ("long", "short", None)]
    rows += [(None, "no id", "short"), (7, None, "short"), (8, "", "empty")]
    found = languages.training_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {(text, lang) for lang, text in found} <= {(text, lang) for _, text, lang in rows}
    assert sorted(lang for lang, _ in found if lang != "empty") == ["long"] + ["short"] * 5
    hashes = spark.range(300).where(~languages.held_out(F.col("id"))).orderBy(F.xxhash64("id")).limit(5)
    assert {text.split()[0] for lang, text in found if lang == "short"} == {f"word{r.id}" for r in hashes.collect()}


def test_languages_without_labels_or_letters(docs):
    assert {r.lang_pred for r in languages.predict(docs.select("doc_id", "text"), languages.fit([])).collect()} == {"und"}
    model = languages.fit([("en", "the of and"), ("de", "der die das")] * 4)
    clashing = docs.select("doc_id", "text", F.lit("x").alias("lang_pred"), F.lit(None).alias("score"))
    found = {r.doc_id: r for r in languages.predict(clashing, model).collect()}
    assert found[42].lang_pred == found[43].lang_pred == "und" and found[42].score == 0
    assert all(0 <= r.score <= 1 for r in found.values())


def test_held_out_languages_are_recognised(spark, sf001):
    found = languages.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_notices_are_found_wherever_they_stand(spark):
    rng, filler = random.Random(2), _texts(1)[0].split()
    rows, planted = [], {}
    for i in range(120):
        words = rng.choices(filler, k=rng.randint(0, 300))
        if i % 3:
            name = rng.choice(list(licenses.NOTICES))
            place = rng.randint(0, len(words))
            words[place:place] = licenses.NOTICES[name].upper().split()
            planted[i] = (name, place)
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame([*rows, (500, None), (501, "")], "doc_id long, text string")
    found = {r.doc_id: (r.license, r.first_word) for r in licenses.scan(docs, licenses.NOTICES).collect()}
    assert found == planted


def test_common_licences_are_found(spark):
    texts = {
        "BSD text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "LGPL-2.1 header": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "CC-BY-SA-4.0 header": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        **{k: licenses.NOTICES[k] for k in ("ISC full text", "MPL-2.0 full text", "AGPL-3.0 full text", "BSD-2-Clause full text", "BSD-3-Clause full text")},
    }
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    found = [(r.doc_id, r.license) for r in licenses.scan(docs, licenses.NOTICES).collect()]
    assert sorted(found) == list(enumerate(texts))


@pytest.mark.parametrize("marker", ["", " * ", "# ", "// "])
def test_notices_are_found_in_comments(spark, marker):
    lines = licenses.NOTICES["MIT full text"].splitlines()
    docs = spark.createDataFrame([(1, "int x;\n" + "\n".join(marker + line for line in lines))], "doc_id long, text string")
    (found,) = licenses.scan(docs, licenses.NOTICES).collect()
    words = sum(len((marker + line).split()) for line in lines)
    skipped = len(marker.split())
    assert (found.license, found.first_word, found.n_words, found.containment) == ("MIT full text", 2 + skipped, words - skipped, 1)
