"""Corpus operators on small tables, against plain versions written here. All texts are made up for the tests."""

import os
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from regtidy.llm import (
    byte_bpe,
    exact_dedup,
    language,
    licenses,
    neighbours,
    order_minhash,
    packing,
    repeated_spans,
    shards,
    simhash,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, score double, shard string"
WORDS = "der die das und Haus Baum geht schnell the and house tree goes quickly le la maison arbre va vite".split()


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(WORDS[:8] if i % 2 else WORDS[8:14], 40)) + "." for i in range(30)]
    texts += [texts[0], texts[0].upper(), texts[1] + " neu", "", None, "  \n", "123 !?", "é", "long " * 9000, "x" * 20_000]
    out = [(i, t, "de" if i % 2 else "en", 0.5, "a") for i, t in enumerate(texts)]
    return out + [(None, texts[2], None, None, None), (3, texts[3], "de", 0.1, None), (3, texts[3], "de", 0.1, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_long_texts_are_read_like_short_ones(docs):
    languages, table = language.learn_languages(docs)
    for german, english in ((6000, 0), (4000, 2000), (3000, 3000)):
        words = np.random.default_rng(5).permutation(np.resize(WORDS[:8], german).tolist() + np.resize(WORDS[8:14], english).tolist())
        text = pa.array([" ".join(words)])
        grams, first, _ = language._words(text)
        plain = language.language_shares(np.add.reduceat(table[grams], first, axis=0), np.zeros(1, int))[0]
        np.testing.assert_allclose(language.long_text_shares(*language._distinct_words(text, table, 1 << 16)), plain, atol=1e-3)
    whole = language.identify(pa.array(["...", " ".join(WORDS[:8]) * 20_000, "1 " * 400_000, None]), languages, table).to_pylist()
    assert [w["language"] for w in whole] == ["und", "de", "und", "und"]


def test_languages_and_mixtures(docs, none):
    languages, table = language.learn_languages(docs)
    assert languages == ["de", "en"]
    found = docs.select("text", "lang", language.language_of(F.col("text"), languages, table).alias("f")).collect()
    assert all(r.f.language == "und" and r.f.score == 0 for r in found if not any(c.isalpha() for c in r.text or ""))
    assert all(r.f.language == r.lang for r in found if r.lang and r.text and r.text.count(" ") == 39 and not r.text.isupper())
    mixed = language.identify(pa.array([" ".join(WORDS[:8] * 5 + WORDS[8:14] * 5)]), languages, table)[0].as_py()
    assert set(mixed["languages"]) == {"de", "en"} and abs(sum(mixed["shares"]) - 1) < 0.01
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns and kept.where("text is null").isEmpty()
    assert language.keep_identified(none).count() == 0


def test_every_labelled_language_is_learned(spark):
    names = [f"l{i:03}" for i in range(210)]
    table = spark.createDataFrame([(f"{name} {name}", name) for name in names], "text string, lang string")
    assert language.learn_languages(table)[0] == names


def _simhash(text):
    words = _lower(text).split()
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicates_match_all_pairs(docs, none, rows):
    known = [(k, _simhash(t)) for k, t, *_ in rows]
    got = {(r.doc_id, r.fingerprint % 2**64, r.component) for r in simhash.near_duplicates(docs).collect()}
    group = {p: {p} for _, p in known}
    for _, a in known:
        for _, b in known:
            if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[a]:
                    group[p] = group[a]
    assert got == {(k, p, min(i for i, q in known if q in group[p] and i is not None)) for k, p in known}
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.count() == len({id(group[p]) for _, p in known}) and kept.columns == docs.columns
    assert simhash.near_duplicates(none).count() == 0


def test_near_pairs_match_plain_distances():
    rng = np.random.default_rng(1)
    centre = rng.integers(0, 2**63, 3).astype(np.uint64)
    prints = np.array([int(centre[i % 3]) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), False)) for i in range(150)], np.uint64)
    sizes = np.array([80, 1, 69])
    group = np.repeat([0, 1, 2], sizes)
    want = {(i, j) for i in range(150) for j in range(i + 1, 150) if group[i] == group[j] and (int(prints[i]) ^ int(prints[j])).bit_count() <= 3}
    assert set(zip(*map(np.ndarray.tolist, simhash.near_pairs(prints, sizes, 3)), strict=True)) == want


def test_joined_halves_encode_like_the_whole():
    ranks = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    bpe, rng = byte_bpe.ByteBpe(ranks), np.random.default_rng(0)
    for i in range(200):
        text = "".join(rng.choice(list("abst'rlv \n\t.,12é漢🙂\x1c\x85"[i % 5 :]), rng.integers(1000, 6000)))
        ids = bpe.encode(text)
        assert ids == whole.encode_ordinary(text) and bpe.decode(ids).decode() == text


def test_shards_are_even_and_whole(spark, none):
    rows = spark.range(5000).selectExpr("id", "IF(id % 3 = 0, 7L, id % 90) AS size", "'x' AS shard")
    placed = shards.shard_by_size(rows, "size", 8).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in placed:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(r.id for r in placed) == list(range(5000)) and len(sizes) == 8
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 90
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.shard_by_size(none.selectExpr("doc_id", "1L AS size"), "size").count() == 0


def test_equal_texts_match_plain_groups(docs, none, rows):
    groups = defaultdict(list)
    for key, text, *_ in rows:
        groups[_lower(text)].append(key)
    got = exact_dedup.equal_texts(docs).join(docs.select("doc_id").distinct(), "doc_id").collect()
    text_of = {k: _lower(t) for k, t, *_ in rows}
    for r in got:
        own = groups[text_of[r.doc_id]]
        assert r.group_size == len(own) and r.keep_id == max(k for k in own if k is not None)
    kept = exact_dedup.keep_one_of_equal_texts(docs)
    assert sorted(_lower(r.text) for r in kept.collect()) == sorted(groups) and kept.columns == docs.columns
    assert exact_dedup.equal_texts(none).count() == 0


def test_hash_collisions_give_way_to_digests(spark):
    text = spark.createDataFrame([("one.",), ("two.",)], "text string")
    clash = [r[0] for r in text.select(F.xxhash64("text")).collect()]
    recipes = [tuple(r[0]) for r in text.select(exact_dedup.recipe(F.col("text"), clash)).collect()]
    assert len(set(recipes)) == 2 and all(len(r) == 4 for r in recipes)


def test_packing_is_whole_and_tight(docs, none, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    odd = ["don't STOP!!\nnow|x  İΣ ς\x01 \x02a <|endoftext|> 12.5 ﬁ é", "a&&& b,\tc"]
    words = packing.WordIds(definition)
    ids, ends = words.encode(pa.array(odd))
    assert [i.tolist() for i in np.split(ids, ends[:-1])] == [[*plain.encode(t, add_special_tokens=False).ids, packing.END] for t in odd]
    placed = packing.pack(packing.tokenize(docs, definition).drop("ids")).collect()
    assert sum(r.length for r in placed) == sum(len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, *_ in rows)
    sequences = defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(own), sorted(own)[1:], strict=False)) and sum(n for _, n in own) <= 2048
    assert len(sequences) == -(-sum(r.length for r in placed) // 2048)
    assert packing.pack(packing.tokenize(none, definition)).count() == 0


def test_packed_sequences_hold_their_tokens(spark):
    texts = ["the house tree goes quickly", "le maison arbre " * 1500, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = defaultdict(list)
    for r in corpus_pipeline.pack_sequences(spark, docs, "").orderBy("doc_id", "piece").collect():
        assert len(r.ids) == 4 * r.length
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert [got[i] for i in range(3)] == [[*plain.encode(t, add_special_tokens=False).ids, packing.END] for t in texts]


def test_order_minhash(spark):
    words = [f"w{i}" for i in range(400)]
    texts = {"a": " ".join(words), "edited": " ".join([*words[:390], *"some other words".split()]), "back": " ".join(reversed(words)), "again": "la " * 500, "none": "", "null": None}
    table = spark.createDataFrame(list(texts.items()), "name string, text string")
    sig = {r.name: r.s for r in table.select("name", order_minhash.signature(F.col("text")).alias("s")).collect()}
    assert sig["none"] == sig["null"] == [] and len(sig["again"]) > 40  # repeats count as pairs of their own
    alike = lambda a, b: spark.range(1).select(order_minhash.likeness(F.lit(sig[a]), F.lit(sig[b]))).first()[0]
    assert alike("a", "a") == 1 and alike("a", "edited") > 0.8 and alike("a", "back") < 0.1


def test_next_rows_wrap_around(spark, none):
    keys = [int(k) for k in np.random.default_rng(0).choice(10_000, 300, False)]
    got = neighbours.with_next(spark.createDataFrame([(k,) for k in keys], "k long"), "k", ["k"]).collect()
    order = sorted(keys, reverse=True)
    assert {r.k: r.next.k for r in got} == dict(zip(order, order[1:] + order[:1], strict=True))
    assert neighbours.with_next(none.select("doc_id"), "doc_id", ["doc_id"]).count() == 0


def test_licence_rules(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "MIT license and MIT LICENSE", "GNU Lesser General Public License v3", "no such thing", "", None]
    got = licenses.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[(p.label, p.word) for p in r.places] for r in got] == [[("apache", 3)], [("mit", 0), ("mit", 3)], [("gpl", 2)], [], [], []]
    # The shorter statement within the longer one is left out.
    assert [sorted({d.label for d in r.detections}) for r in got] == [["apache"], ["mit"], ["lgpl"], [], [], []]
    assert [r.n_words for r in got] == [8, 5, 6, 3, 0, 0] and got[0].score == 0.9 and got[3].score == 0


def test_licences_by_short_names_and_own_sentences(spark):
    cases = {
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "Text: CC BY-SA 3.0": "cc-by-sa",
        "Released under Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
        "It is released under the GPL.": "gpl",
        "Distributed under the terms of the\n * MIT": "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "Permission is hereby granted, free of charge, to any person or organization": "bsl",
        "Redistribution and use in source and binary forms, with or without modification": "bsd",
        "This program is free software: you can redistribute it and/or modify it": "gpl",
        "Available under Python 3, subject to general public approval": "",
        "Send it cc by noon": "",
    }
    table = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = licenses.scan_licences(table).orderBy("doc_id").collect()
    assert [",".join(sorted({d.label for d in r.detections})) for r in got] == list(cases.values())


def _example(pattern):
    """A text that a rule matches: optional words left out, the first of each choice taken."""
    for short, text in (("<u>", "licensed under"), ("<l>", "license"), ("<v>", ""), ("<s>", "this file"), ("[cs]", "s"), ("[0-9]+", "4"), (" ?", "")):
        pattern = pattern.replace(short, text)
    while "(?:" in pattern:
        pattern = re.sub(r"\(\?:([^()|]*)[^()]*\)(\?|\{\d,\d\}|\{2\})?", lambda m: "" if (m[2] or " ")[:2] in ("?", "{0") else m[1], pattern)
    return re.sub(r"\[(.)[^]]*\]", r"\1", pattern)


def test_every_licence_rule_finds_its_label(spark):
    rules = licenses.read_rules()
    assert len(rules) > 200
    texts = [f"x {_example(pattern).upper()}. y" for *_, pattern in rules]
    got = licenses.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for (label, priority, keyword, pattern), text, row in zip(rules, texts, got, strict=True):
        # Another rule may hold a stronger or longer statement around this one.
        assert any(d.label == label or d.priority >= priority for d in row.detections), (pattern, text)
        assert len(text.split()) - 2 <= licenses.REACH and f" {keyword}" in text.lower()


def test_licence_statements_in_long_texts_match_a_plain_version(spark):
    rng = np.random.default_rng(11)
    parts = ["mit license", "licensed under the apache license version 2 0", "gnu lesser general public license", "license mit", "a", "b c", "cc by nc 4 0"]
    texts = [" ".join(rng.choice(parts, n)) for n in (5, 60, 400, 900)]
    patterns = []
    for label, priority, _, pattern in licenses.read_rules():
        for short, full in licenses.SHORTHANDS.items():
            pattern = pattern.replace(short, full)
        patterns.append((label, priority, re.compile(f" {pattern}(?= )")))
    got = licenses.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for text, row in zip(texts, got, strict=True):
        line = f" {text} "
        found = [(label, priority, line[: m.start()].count(" "), line[: m.end()].count(" ") - 1) for label, priority, p in patterns for m in p.finditer(line)]
        stands = [d for d in found if not any(o[2] <= d[2] and o[3] >= d[3] and (o[1], o[3] - o[2]) > (d[1], d[3] - d[2]) for o in found)]
        assert sorted(map(tuple, row.detections)) == sorted(stands)


def test_repeated_passages_stay_once(docs, none, spark):
    passage = " ".join(f"Sentence {i} tells of the same long thing again and again." for i in range(6))
    texts = [f"Own start {i}. {passage} Own end {i}." for i in range(3)] + ["Nothing shared here. At all.", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in repeated_spans.remove_repeated_passages(table).orderBy("doc_id").collect()]
    assert got == [texts[0], "Own start 1. Own end 1.", "Own start 2. Own end 2.", *texts[3:]]
    assert repeated_spans.remove_repeated_passages(docs).count() == docs.count()
    assert repeated_spans.remove_repeated_passages(none).count() == 0


def test_runs_are_the_same_only_if_both_hashes_are(spark):
    columns = "row struct<key: long, text: long>, hash long, check int, first int, last int"
    spans = spark.createDataFrame([((k, 0), h, c, 0, k) for k, h, c in [(1, 5, 1), (2, 5, 2), (3, 5, 1), (4, 6, 1), (5, 6, 1)]], columns)
    none = spark.createDataFrame([], "hash long, check int, owner long")
    known = spark.createDataFrame([(6, 1, 4)], none.schema)
    for common in (none, known):
        assert sorted(r.row.key for r in repeated_spans.later_runs(spans, common).collect()) == [3, 5]


def test_a_passage_in_very_many_documents_stays_once(spark):
    passage = " ".join(f"Sentence {i} tells of the same long thing again and again." for i in range(6))
    many = 3 * repeated_spans.COMMON
    table = spark.range(many).select(F.col("id").alias("doc_id"), F.concat(F.lit("Own start "), "id", F.lit(f". {passage} Own end "), "id", F.lit(".")).alias("text"))
    got = {r.doc_id: r.text for r in repeated_spans.remove_repeated_passages(table).collect()}
    assert got == {i: f"Own start {i}. {passage if i == 0 else ''} Own end {i}.".replace(".  ", ". ") for i in range(many)}


def test_passages_inside_sentences_are_found(spark):
    rng = np.random.default_rng(5)
    texts, sizes = [], [51, 51, 51, 52, 55, 60, 70, 80] * 5
    for i, size in enumerate(sizes):
        passage = [f"w{n}" for n in rng.integers(0, 3000, size)]
        if i % 3 == 0:
            passage[size // 2] += "."
        for side in "ab":
            before, after = ([f"{side}{i}{place}{n}" for n in range(rng.integers(1, 30))] for place in "xy")
            texts.append(" ".join([*before, *passage, *after]) + ".")
    for text in [*texts, " \n a. b\n\n c", " ", "long " * 90]:
        parts, words = repeated_spans.sentences(text)
        assert "".join(parts) == text and [len(p.split()) for p in parts] == words.tolist() and words.max() <= repeated_spans.PART_WORDS
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in repeated_spans.remove_repeated_passages(table).orderBy("doc_id").collect()]
    assert got[::2] == texts[::2]
    for size, text, left in zip(sizes, texts[1::2], got[1::2], strict=True):
        gone = len(text.split()) - len(left.split())
        assert size >= gone >= size - 2 * repeated_spans.PART_WORDS
        assert [w for w in left.split() if w[0] == "b"] == [w for w in text.split() if w[0] == "b"]


def test_toxicity_and_group_names(spark, none):
    # Made-up labels: one group is named in toxic texts only, yet a neutral mention must not count against a text.
    texts = [(i, "you idiot muslim go" if i % 2 else "a fine day christian go", i % 2) for i in range(200)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    weights, bias = toxicity.learn_toxicity(table.drop("toxic"), table.drop("text"))
    assert abs(weights["muslim"] - weights["christian"]) < 0.2 * (weights["idiot"] - weights["fine"])
    scores = [r[0] for r in spark.createDataFrame([("idiot",), ("fine",), ("",), (None,)], "t string").select(toxicity.toxicity_of(F.col("t"), weights, bias)).collect()]
    assert scores[0] > 0.5 > scores[1] and scores[2] == scores[3]
    assert toxicity.learn_toxicity(none, none.selectExpr("doc_id", "1 AS toxic"))[0] == {}
