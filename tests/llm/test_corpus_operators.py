"""Corpus operators against plain versions, over small made-up texts; credentials and insults are invented."""

from __future__ import annotations

import hashlib
import os
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from courtstats.llm import (
    byte_bpe,
    decontamination,
    jaccard_join,
    license_scan,
    line_dedup,
    secret_scan,
    token_counts,
    token_files,
    toxicity,
    vector_forest,
)
from courtstats.llm.word_pieces import read_vocabulary

TEXTS = [
    None, "", " ", "a", "Hello, World! it's  two  spaces\n\n\nand lines \t tabs", "<|endoftext|> inside <|startoftext|>x",
    "naïve ΣΊΣΥΦΟΣ İstanbul 中文字 🙂🙂 é \x1c \x85   end ", "word " * 3000, "x" * 5000, "don't DON'T 1234 ½ ٣",
]
SCHEMA = "doc_id long, text string, n_tokens string, label string"  # the last two names clash with results


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "own", "own") for k, t in enumerate(TEXTS)] + [(4, TEXTS[4], None, None), (None, "no id", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_and_files_match_the_library(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    vocabulary = read_vocabulary("word_bpe_49k.json").decode()
    encode = lambda t: Tokenizer.from_str(vocabulary).encode(t or "", add_special_tokens=False).ids
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    counted = token_counts.count_tokens(docs, vocabulary).collect()
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in counted) == sorted(
        (d or -1, len((t or "").encode()), len(encode(t))) for d, t in rows)
    assert token_counts.count_tokens(empty, vocabulary).count() == 0

    token_files.write_token_files(docs, f"{tmp_path}/ids", vocabulary, end_id=2)
    read = sorted(token_files.read_token_files(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    ordered = sorted(rows, key=lambda r: (-1 if r[0] is None else r[0]))
    assert [r.doc_id for r in read] == [d for d, _ in ordered]
    assert b"".join(r.ids for r in read) == b"".join(np.array(encode(t) + [2], "<u4").tobytes() for _, t in ordered)
    token_files.write_token_files(empty, f"{tmp_path}/none", vocabulary, end_id=2)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_planes_give_the_ids_back():
    ids = np.random.default_rng(0).integers(0, 2 ** 32, 2 * token_files.BLOCK_IDS + 7, "u4").astype("<u4")
    assert (token_files.from_planes(*token_files.to_planes(ids), len(ids)) == ids).all()


def test_byte_bpe_matches_tiktoken(docs):
    import tiktoken

    rank_file = read_vocabulary("byte_bpe_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(rank_file),
                              special_tokens={})
    bpe = byte_bpe.byte_bpe(rank_file)
    for text in TEXTS[1:]:
        ids = bpe.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text)
        assert bpe.decode(ids).decode() == text
    assert byte_bpe.encode_texts(docs, rank_file).count() == len(TEXTS) + 2


def test_licences_are_found_word_by_word(spark, empty):
    rows = spark.createDataFrame([
        (1, "Under the MIT license. (Apache License, Version 2.0) under the-mit license"), (2, "CC BY-NC 4.0"),
        (3, "mit license the under"), (4, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in license_scan.scan_licenses(rows).collect()}
    assert {(m.label, tuple(m.starts)) for m in got[1].matches if m.notice} == {("mit", (0, 9)), ("apache-2", (4,))}
    assert [m.label for m in got[2].matches] == ["cc-by-nc"] and 0 < got[2].score < 1
    assert got[3].matches == [] and got[4].n_words == 0 and got[4].score == 0
    assert license_scan.scan_licenses(empty).count() == 0


def test_secrets_match_the_regular_expressions():
    rng, parts = np.random.default_rng(5), ["token", "Secret", "api_key", "=", ":", " ", '"', "abc", "AKIA", "XYZ09", "é",
                                            "0123456789abcdef", "password", "\n", "=="]
    scan = secret_scan.scanner(secret_scan.RULES)
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for _ in range(400):
        text = "".join(rng.choice(parts, 14))
        expected = [(*m.span(), 0) for m in assign.finditer(text) if len(m[1]) >= 6]
        expected += [(*m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [(*m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [s for s in scan.spans(text) if s[2] < 3] == sorted(expected, key=lambda s: (s[0], s[2])), text


def test_nearest_vectors(spark):
    x = np.random.default_rng(3).standard_normal((300, 8))
    x[10] = x[11]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0, 2.0])]
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    found = vector_forest.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=5).collect()
    hits = 0
    for q in range(0, 300, 20):
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        hits += len({r.vec_id for r in mine} & set(np.argsort(-(x @ x[q]) + 1e9 * (np.arange(300) == q))[:5].tolist()))
    assert hits >= 0.9 * 75 and {r.query_id for r in found} == set(range(0, 300, 20))
    assert vector_forest.nearest(vectors.where("vec_id = 900"), vectors).count() == 0


def _prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), 5)) for _ in range(words))


def test_benchmark_items_are_found_whole(spark, empty):
    items = spark.createDataFrame([(1, _prose(1, 30)), (2, "Why? " + _prose(2, 12)), (3, None), (4, "")], "item_id long, text string")
    docs = spark.createDataFrame([(1, _prose(9, 500) + " " + _prose(1, 30).upper() + " " + _prose(8, 90)),
                                  (2, _prose(7, 400)), (3, None), (4, "Why? " + _prose(2, 12))], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_contaminated(docs, items).collect()} == {(1, 1), (4, 2)}
    assert decontamination.find_contaminated(empty, items).count() == 0
    assert decontamination.find_contaminated(docs, items.where("item_id > 2")).count() == 0


def test_later_repeated_lines_go(spark, empty):
    shared = ". ".join(_prose(k, 15) for k in range(5)) + ". "
    rows = [(1, _prose(21, 40) + ". " + shared + _prose(22, 40)), (2, _prose(23, 40) + ". " + shared + _prose(24, 40)),
            (3, _prose(25, 60)), (4, "short line\nother"), (5, "short line\nother"), (6, None), (7, rows_text := _prose(26, 70)),
            (8, rows_text)]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = dict(rows)
    assert got[2].text == texts[2].replace(shared, "") and got[2].n_removed == 5 and got[8].text == ""
    assert all(got[d].text == texts[d] for d in (1, 3, 4, 5, 6, 7))
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def _kept_lines(spark, texts: list[str]) -> list[list[str]]:
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return [r.text.split("\n")[:-1] for r in got.orderBy("doc_id").collect()]


def _lines(seed: int, sizes: list[int]) -> list[str]:
    return [_prose(1000 * seed + k, n) for k, n in enumerate(sizes)]


def test_repeated_passages_go_whole_whatever_their_neighbours(spark):
    rng, docs, own = np.random.default_rng(6), [], []
    for k in range(60):
        passage = _lines(k, [7, 12, 3, 14, 9, 5 + k % 30])  # 50 to 79 words
        for copy in range(2):
            before, after = (_lines(100 + 4 * k + 2 * copy + side, rng.integers(2, 16, 6).tolist()) for side in (0, 1))
            docs.append("\n".join(before + passage + after) + "\n")
            own.append(before + ([] if copy else passage) + after)
    assert _kept_lines(spark, docs) == own


def test_only_runs_that_stand_earlier_as_a_whole_go(spark):
    docs, own = [], []
    for k in range(20):
        passage, first, second = (_lines(10 * k + 500 + n, [14] * 4) for n in range(3))
        around = [_lines(10 * k + 503 + n, [14] * 3) for n in range(6)]
        mixed = around[4] + first[:2] + second[:2] + around[5]  # two short matches that adjoin
        rows = [around[0] + passage[1:2] + around[1], around[2] + passage, passage + around[3], first, second, mixed]
        docs += ["\n".join(row) + "\n" for row in rows]
        own += [*rows[:2], around[3], *rows[3:]]
    assert _kept_lines(spark, docs) == own


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (2, 50)])
def test_links_match_all_pairs(spark, empty, words, percent):
    rng, texts = np.random.default_rng(4), [None, "", "one", "One", "two words"]
    for seed in range(12):
        original = _prose(seed, 60 + 20 * seed).split()
        for edits in (0, 0, 1, 2, 4, 9):
            copy = list(original)
            for place in rng.integers(0, len(copy), edits):
                copy[place] = "changed"
            texts.append(" ".join(copy))
        texts.append(" ".join(original[:len(original) // 2 + 3]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = jaccard_join.link_similar(docs, words, percent).collect()
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    assert sorted(tuple(r) for r in got) == [(k, len(s), label[k]) for k, s in enumerate(sets)]
    assert jaccard_join.link_similar(empty, words, percent).count() == 0


def test_blocks_of_large_groups_find_the_same_links():
    sets = [np.unique(np.concatenate([np.arange(95), 1000 * k + np.arange(k % 7)])).astype("u8") for k in range(60)]
    whole = jaccard_join.linked_pairs(sets, Fraction(9, 10))
    part = np.arange(60) % 2
    assert len(whole) == 59 and all(part[a] != part[b] for a, b in jaccard_join.linked_pairs(sets, Fraction(9, 10), part))


def test_common_passage_ties_only_texts_that_may_link(spark):
    rng = np.random.default_rng(4)
    passage, sets = rng.integers(0, 2 ** 63, 20, "u8"), []
    for size in (90, 100, 110):  # each with two near copies
        body = np.concatenate([passage, rng.integers(0, 2 ** 63, size, "u8")])
        sets += [np.sort(np.append(body, rng.integers(0, 2 ** 63, k, "u8"))) for k in range(3)]
    similarity = Fraction(4, 5)
    signed = spark.createDataFrame([(k, int(v)) for k in range(9) for v in passage], "node long, segment long")
    sketches = spark.createDataFrame([(k, len(s), jaccard_join.sketch(s)) for k, s in enumerate(sets)],
                                     "node long, n_shingles long, sketch binary")
    ties = jaccard_join._ties_of_rarest(signed, sketches, similarity).collect()
    assert len(ties) == 6 and all(a // 3 == b // 3 for a, b in ties)


def test_disguised_insults_are_scored(spark, empty):
    insults = ["", " you loser", "", " pathetic", "", " you pathetic loser"]  # on every second document
    rows = [(k, _prose(100 + k, 30) + insults[k % 6]) for k in range(240)]
    docs = spark.createDataFrame(rows + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(240)] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    corpus = docs.unionByName(spark.createDataFrame([(2000 + k, "the loser is pathetic " * 20) for k in range(9)], docs.schema))
    model = toxicity.fit(corpus, labels)
    asked = ["you l0ser", "l o s e r and p4thetic", "looooser", "a l o s e r", "y o u l 0 s e r a n d", "(l o s e r)", "(l0ser)",
             "“l0ser”", "l" + "o" * 30 + "ser", _prose(7, 20), "", None]
    scored = spark.createDataFrame(list(enumerate(asked)), "k int, text string").select(
        "k", toxicity.toxicity_score(toxicity.F.col("text"), model).alias("s")).orderBy("k").collect()
    assert [r.s >= 0.5 for r in scored] == [True] * 9 + [False] * 3
    assert toxicity.fit(empty, labels).words == {}
