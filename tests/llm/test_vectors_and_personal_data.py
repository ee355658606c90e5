"""Whitening, hard negatives and personal data against plain versions, on small rows with odd ones among them."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtstats.llm import decontamination, hard_negatives, jobs, personal_data, toxicity, whitening
from courtstats.llm.vectors import on_grid

VECTORS = "vec_id long, embedding array<float>, label int, x string"


def odd_vectors(n, length=6, seed=3):
    rng = np.random.default_rng(seed)
    middle = rng.standard_normal((4, length))
    rows = [(i, [float(np.float32(v)) for v in middle[i % 4] + 0.4 * rng.standard_normal(length)], i % 3, "a") for i in range(n)]
    rows += [(n + i, rows[n // 2][1], i % 3, None) for i in range(40)]  # copies
    return rows + [(n + 50, None, 1, ""), (n + 51, [1.0, None] * 3, 1, ""), (n + 52, [float("nan")] * length, 1, ""),
                   (n + 53, [float("inf")] * length, 1, ""), (n + 54, [0.0] * length, 1, ""), (n + 55, [], 1, ""),
                   (n + 56, rows[3][1], None, "")]


def grid(rows):
    return [(i, np.floor(256 * np.array(e)).astype(int), label) for i, e, label, _ in rows
            if e and None not in e and np.isfinite(e).all()]


def test_whitening_equals_a_dense_solution(spark):
    rows = odd_vectors(200)
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS)).toPandas()
    placed = grid(rows)
    points = np.unique([x for _, x, _ in placed], axis=0)
    n, sums = len(points), points.sum(0)
    values, vectors = np.linalg.eigh((points - sums / n).T @ (points - sums / n) / n)
    assert sorted(set(got.vec_id)) == [i for i, _, _ in placed] and len(got) == 4 * len(placed)
    by_id = got.pivot(index="vec_id", columns="component", values="whitened")
    for component in range(4):
        expected = np.array([(x - sums / n) @ vectors[:, -1 - component] for _, x, _ in placed]) / np.sqrt(values[-1 - component])
        found = by_id[component + 1].to_numpy()
        assert np.allclose(found, expected, atol=1e-9) or np.allclose(found, -expected, atol=1e-9)
    exact = {i: int(((n * x - sums) ** 2).sum()) for i, x, _ in placed}
    assert all(int(d) == exact[i] for i, d in zip(got.vec_id, got.deviation)) and set(got.n) == {n}
    assert np.allclose(got.groupby("component").explained.first(), values[:-5:-1] / values.sum())
    assert got.identity_error.max() < 1e-9


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [0.5, 1.0]), (1, [0.5, 1.0]), (None, [0.5, 1.0]), (2, [1.0])],
                                 "vec_id long, embedding array<double>")
    got = whitening.whiten(same).collect()
    assert len(got) == 7 and all(r.whitened is None and r.explained == 0 and r.deviation == 0 for r in got)
    assert whitening.whiten(same.where("false")).count() == 0


def test_close_eigenvalues_have_orthogonal_vectors():
    turn = np.linalg.qr(np.random.default_rng(0).standard_normal((12, 12)))[0]
    matrix = turn @ np.diag([5, 5, 5, 5 - 1e-9, *range(4, -4, -1)]) @ turn.T
    values, vectors = whitening.leading_components(matrix, 5)
    assert np.allclose(values, [5, 5, 5, 5, 4], atol=1e-8)
    assert np.allclose(vectors @ vectors.T, np.eye(5), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-8)


def plain_negatives(rows, every, k=5):
    out = []
    for anchor, q, label in rows:
        if anchor % every:
            continue
        ranked = sorted(((-int(x @ q), i, other) for i, x, other in rows if i != anchor and len(x) == len(q)))
        for score, positive, _ in [r for r in ranked if r[2] == label][:k]:
            near = [r for r in ranked if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score][:k]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [hard_negatives.BLOCK_ROWS, 7])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "WAVE_ANCHORS", 9)
    monkeypatch.setattr(hard_negatives, "WALK_ROWS", 5)
    monkeypatch.setattr(hard_negatives, "LEAST_BLOCKS", 4)
    rows = odd_vectors(240) + [(1000 + i, [0.1 * i, 1.0], i % 2, "") for i in range(12)]
    table = spark.createDataFrame(rows, VECTORS)
    got = hard_negatives.mine_hard_negatives(
        table.withColumn("x", on_grid(F.col("embedding"))), F.col("vec_id") % 10 == 0).collect()
    labelled = [r for r in grid(rows) if r[2] is not None]
    assert sorted(map(tuple, got)) == plain_negatives(labelled, 10) and len(got) > 100


def test_hard_negatives_without_anchors(spark):
    table = spark.createDataFrame(odd_vectors(9), VECTORS).withColumn("x", on_grid(F.col("embedding")))
    assert hard_negatives.mine_hard_negatives(table, F.lit(None).cast("boolean")).count() == 0
    assert hard_negatives.mine_hard_negatives(table.where("false"), F.lit(True)).count() == 0


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, found):
    digits = [int(d) for d in re.sub("[^0-9]", "", found)]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind != "phone" or 8 <= len(digits) <= 15


def test_exact_spans_equal_plain_patterns():
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choice("0123.@a+_ -(1é") for _ in range(rng.randint(0, 40)))
        plain = [(kind, m.start(), m.end()) for kind, p in PLAIN.items() for m in re.finditer(p, text) if holds(kind, m[0])]
        assert personal_data.exact_spans(text) == plain, text


@pytest.mark.parametrize("part", ["a", "1", "@", "+1", "A", "Aa ", "1 ", "a@", "1.", "(", "[at]", "AB12"])
def test_long_repetitive_texts_are_read_in_linear_time(part):
    text = part * (300_000 // len(part))
    assert isinstance(personal_data.candidate_spans(text, personal_data.exact_spans(text)), list)


def made_up_letters(n, seed):
    """Invented sentences for this test, with the words that are personal data in them, if any."""
    rng = random.Random(seed)
    names, surnames = ["Anna", "Peter", "Laura", "Thomas", "María"], ["Velden", "Okoro", "Brandt", "Leclerc", "Nowak"]
    number = lambda: f"{rng.randint(200, 999)}-{rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    ssn = lambda: f"{rng.randint(100, 600)}-{rng.randint(10, 99)}-{rng.randint(1000, 9999)}"
    for i in range(n):
        kind, name = rng.randrange(6), f"{rng.choice(names)} {rng.choice(surnames)}"
        yield i, *[
            (f"Please call {name.split()[0]} on my phone {(x := number())} tonight.", [x]),
            (f"The spare part has serial {number()} in release notes.", []),
            (f"Her social security number is {(x := ssn())} as filed.", [x]),
            (f"Kind regards from {name} and the whole team.", [name]),
            (f"See figure {ssn()} of that issue for more.", []),
            ("Nothing of the kind stands in this sentence.", []),
        ][kind]


def test_labelers_and_classifier_find_further_spans(spark):
    letters = list(made_up_letters(600, 1))
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in letters], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    right = sum({text[s.start:s.end] for s in found[i].spans} == set(personal) for i, text, personal in letters)
    assert right / len(letters) > 0.95 and not any(r.exact for r in found.values())


def test_label_model_learns_which_labeler_to_trust():
    rng = np.random.default_rng(2)
    truth = rng.random(5000) < 0.4
    says = lambda p: np.where(rng.random(5000) < p, truth, ~truth) * 2 - 1
    votes = np.stack([says(0.95), says(0.9), says(0.55), np.where(rng.random(5000) < 0.5, says(0.85), 0)], 1)
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    likely, rates = personal_data.label_model(patterns, counts)
    assert np.allclose(rates[1, :, 2], [0.95, 0.9, 0.55, 0.43], atol=0.04)
    assert np.allclose(rates[0, :, 2], [0.05, 0.1, 0.45, 0.08], atol=0.04)
    assert ((likely[place.ravel()] > 0.5) == truth).mean() > 0.95


def test_odd_documents_and_query_columns(spark, tmp_path):
    mail = "ann.made-up@mail.example.org"  # invented for this test
    rows = [(1, None, 7), (1, "", 7), (None, f"é {mail}, or 10.0.0.256", 7), (3, f"{mail} 8.8.8.8", 7), (3, f"{mail} 8.8.8.8", 7)]
    spark.createDataFrame(rows, "doc_id long, text string, exact int").write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.run_personal_data(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.n_email, r.n_ip, r.spans) for r in got) == [
        (0, 1, 0, "email:2:30"), (1, 0, 0, ""), (1, 0, 0, ""), (3, 1, 1, "email:0:28,ip:29:36"), (3, 1, 1, "email:0:28,ip:29:36")]
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_benchmark_scores_do_not_depend_on_the_number_of_passes(spark, monkeypatch):
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choice(["red", "tree", "runs", "over", "seven", "quiet", "hills", "and", "the", "by"]) + str(
        rng.randrange(9)) for _ in range(n))
    items = [(k, some(rng.randrange(8, 30))) for k in range(40)] + [(3, "the1 the2"), (50, None), (51, " ")]
    docs = [(k, f"{some(50)} {items[k][1]} {some(20)}") for k in range(0, 40, 3)]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    find = lambda: sorted((r.doc_id, r.item_id, round(r.score, 9), r.overlap)
                          for r in decontamination.find_contaminated(docs, items).collect())
    at_once = find()
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 7)
    assert find() == at_once and {(d, i) for d, i, *_ in at_once} >= {(k, k) for k in range(0, 40, 3)}


def test_words_written_with_spaces_or_signs_are_read():
    reader = toxicity.Reader(np.zeros(toxicity.LETTERS ** 3))  # invented words
    assert "bad" in reader.words("so b a d, then")
    assert len(reader.words("1 2 3 4 5 " * 20_000)) < 20
