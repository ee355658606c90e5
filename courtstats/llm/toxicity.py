"""Toxicity of texts, scored after undoing disguised spelling.

Writers hide words as ``l0ser``, ``l o s e r`` or ``looooser``. A disguised word is read as a lattice: each
character may stand for itself or for the letters it resembles, and a repeated letter for one or two. The
Viterbi path under a character language model, counted over the whole corpus, restores the word. Among letters
that are written apart, a word may begin and end anywhere, and every such word is read. A text is then scored by
its most telling restored words, with weights learned from labelled documents.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstats.llm.word_pieces import WORDS_KEPT, Remembered
from courtstats.session import limit_text_batches

#: Letters that digits and signs are written for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: A letter and at least three more, each after one sign.
DOTTED = re.compile(r"[^\W\d_](?:[.*_-][^\W\d_]){3,}").fullmatch
SPACED_LETTERS = 3  # so many single letters in a row may be a word written with spaces
#: Letters and look-alikes, with at least two letters and one look-alike; or any letter three times in a row.
SIGNED = re.compile(r"(?=.*[0134578@$!|+9])(?=(?:.*?[^\W\d_]){2})(?:[^\W_]|[@$!|+])+").fullmatch
REPEATED = re.compile(r"([^\W\d_])\1\1").search
EDGES = ".,;:?\"'()[]{}<>*_-%&#!“”‘’«»"
OPENING = EDGES.replace("!", "")  # a word may begin with ! for i
STRETCHED = re.compile(r"(.)\1{3,}")
LONGEST_WORD = 50  # no language here has longer ones, once stretched letters are cut to three
LONGEST_SPACED = 20  # letters of a word that is written with spaces
LETTERS = 28  # a to z, any other letter, anything else
SUBSTITUTED = math.log(0.1)  # how likely a writer is to replace or repeat a letter
PREFIXES = (4, 5, 6)
WORDS_AT_ONCE = 20_000  # words of a text that are read together
SIGNS = 3  # the most telling words of a text that are weighed
TRAINING_ROWS = 40_000  # most labelled documents that a model is fitted on, picked by a hash of their ids


def letter_classes(text: str) -> np.ndarray:
    """Each character's class: 0 to 25 for a to z, 26 for other letters, 27 for anything else."""
    codes = np.frombuffer(text.lower().encode("latin-1", "replace"), "u1")
    return _CLASS[codes]


_CLASS = np.array([b - 97 if 97 <= b <= 122 else 26 if chr(b).isalpha() else 27 for b in range(256)], "i4")


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of a character after two others, counted over all texts; ``LETTERS`` cubed values."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS ** 3, "i8")
        for batch in batches:
            for text in batch.column(0):
                c = letter_classes(f"  {text.as_py()} ")
                total += np.bincount((c[:-2] * LETTERS + c[1:-1]) * LETTERS + c[2:], minlength=LETTERS ** 3)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["triple", "n"])

    counts = np.full(LETTERS ** 3, 0.1)
    texts = docs.select("text").where(F.length("text") > 0)
    for triple, n in texts.mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n")).collect():
        counts[triple] += n
    by_pair = counts.reshape(-1, LETTERS)
    return np.log(by_pair / by_pair.sum(1, keepdims=True)).reshape(-1)


def restore(word: str, model: np.ndarray) -> str:
    """The most likely reading of a lower-case disguised word: its best path through the lattice."""
    paths = {(27, 27): (0.0, "")}
    previous, run = "", 0
    for char in word + " ":
        run = run + 1 if char == previous else 1
        previous = char
        choices = [(c, SUBSTITUTED) for c in LOOK_ALIKES.get(char, "")]
        if char == " " or char.isalpha():
            choices.append((char, 0.0))
        elif not choices:
            choices.append((char, 0.0))
        best: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in paths.items():
            for c, cost in choices:
                k = int(_CLASS[ord(c)]) if ord(c) < 256 else 26 if c.isalpha() else 27
                new = score + cost + model[(a * LETTERS + b) * LETTERS + k]
                if run < 3 and new > best.get((b, k), (-math.inf,))[0]:
                    best[b, k] = (new, text + c)
            if run > 1 and char != " ":  # the repetition means nothing
                new = score + SUBSTITUTED
                if new > best.get((a, b), (-math.inf,))[0]:
                    best[a, b] = (new, text)
        paths = best
    return max(paths.values())[1].rstrip()


def spaced_words(words: list[str]) -> Iterator[str]:
    """All words that runs of single letters may hold; punctuation may stand before and after a run."""
    single = [k for k, word in enumerate(words) if len(word) == 1]
    if len(single) >= SPACED_LETTERS - 2:
        for _, run in groupby(enumerate(single), lambda x: x[1] - x[0]):
            places = [k for _, k in run]
            before, after = words[max(0, places[0] - 1):places[0]], words[places[-1] + 1:places[-1] + 2]
            letters = [w for word in before if len(w := word.lstrip(OPENING)) == 1]
            letters += [words[k] for k in places] + [w for word in after if len(w := word.rstrip(EDGES)) == 1]
            joined = STRETCHED.sub(r"\1\1\1", "".join(letters))
            so_far = list(accumulate(map(str.isalpha, joined), initial=0))
            for start in range(len(joined)):
                for end in range(start + SPACED_LETTERS, min(start + LONGEST_SPACED, len(joined)) + 1):
                    if so_far[end] - so_far[start] > 1:  # signs alone are no word
                        yield joined[start:end]


class Reader:
    """Restored words of texts, each as what ``value`` makes of it; remembers words it met lately."""

    def __init__(self, model: np.ndarray, value: Callable[[str], object] = str):
        self.model = model
        self.look_up = Remembered(lambda words: [value(self._read(word)) for word in words]).look_up

    def words(self, text: str) -> set[object]:
        words, found = text.lower().split(), set()
        for some in batched(chain(set(words), spaced_words(words)), WORDS_AT_ONCE):
            found.update(self.look_up(list(set(some))))
        return found

    def _read(self, word: str) -> str:
        closing = EDGES + "$|+@" if word[-2:-1] == word[-1:] else EDGES  # doubled signs are decoration
        bare = word.lstrip(OPENING).rstrip(closing)
        if DOTTED(bare):
            bare = re.sub(r"[.*_-]", "", bare)
        if len(bare) > LONGEST_WORD:
            bare = STRETCHED.sub(r"\1\1\1", bare)
        if len(bare) <= LONGEST_WORD and (REPEATED(bare) or not bare.isalpha() and SIGNED(bare)):
            bare = restore(bare, self.model)
        return bare.strip(EDGES)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """What a score needs: the character model, word weights, and the weights of a text's strongest signs."""

    characters: np.ndarray
    words: dict[str, float]
    signs: list[float]
    base: float

    def word_weight(self, word: str) -> float:
        """The highest weight among a word and its beginnings; 0 for a word that tells nothing."""
        return max(self.words.get(part, 0.0) for part in parts_of(word))


def parts_of(word: str) -> list[str]:
    """A word, marked as whole, and its beginnings."""
    return [word + " ", *(word[:n] for n in PREFIXES if len(word) >= n)]


def _hash(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary"))


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    At most ``rows`` labels are used. One half of them gives the word weights, the other half the weights of a
    text's strongest words. Null labels and labels without a document are ignored. With labels of one kind
    only, or none, every text gets the same score: the part of toxic ones.
    """
    from pyspark.ml.classification import LogisticRegression  # here, so that tasks don't load pandas with it
    from pyspark.ml.functions import array_to_vector

    limit_text_batches(docs)
    characters = character_model(docs)
    picked = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select(
        "doc_id", "toxic", F.xxhash64("doc_id").alias("_order")).orderBy("_order", "toxic").limit(rows)
    labelled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")
    half = F.col("_order") % 2 == 0

    def count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, counts = Reader(characters), {}
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                for part in {p for w in reader.words(text.as_py()) for p in parts_of(w)} | {""}:
                    counts.setdefault(part, [0, 0])[toxic] += 1
            if len(counts) > WORDS_KEPT:
                yield _counted(counts)
                counts = {}
        yield _counted(counts)

    counted = labelled.where(half).select("text", "toxic").mapInArrow(
        count_parts, "part string, clean long, toxic long").groupBy("part").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    totals = counted.where("part = ''").first()
    n_clean, n_toxic = (totals["clean"], totals["toxic"]) if totals else (0, 0)
    if not n_clean or not n_toxic:
        return ToxicityModel(characters, {}, [0.0] * SIGNS, _logit((n_toxic + 0.5) / (n_clean + n_toxic + 1)))
    # A part tells something if toxic documents hold it at least 4 times as often as clean ones, on 3 or more.
    weight = F.log(((F.col("toxic") + 0.1) / n_toxic) / ((F.col("clean") + 0.1) / n_clean))
    telling = counted.where((F.col("toxic") >= 3) & (weight > math.log(4)) & (F.col("part") != ""))
    words = {r["part"]: r["weight"] for r in telling.select("part", weight.alias("weight")).collect()}

    first = ToxicityModel(characters, words, [], 0.0)
    signs = labelled.where(~half).select(array_to_vector(strongest(F.col("text"), first)).alias("features"),
                                         F.col("toxic").cast("double").alias("label"))
    fitted = LogisticRegression(regParam=1e-3, maxIter=50).fit(signs)
    return ToxicityModel(characters, words, [float(x) for x in fitted.coefficients], float(fitted.intercept))


def _counted(counts: dict[str, list[int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(counts, pa.string()), *(pa.array([n[k] for n in counts.values()], pa.int64()) for k in (0, 1))],
        names=["part", "clean", "toxic"])


def _logit(p: float) -> float:
    return math.log(p / (1 - p))


def strongest(text: Column, model: ToxicityModel) -> Column:
    """The ``SIGNS`` highest word weights of each text, highest first, as an array of doubles."""

    @F.arrow_udf("array<double>")
    def weigh(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        telling = lambda word: (weight, word) if (weight := model.word_weight(word)) else ()
        reader = Reader(model.characters, telling)
        for batch in texts:
            yield pa.array([heapq.nlargest(SIGNS, [0.0] * SIGNS + [w[0] for w in reader.words(t.as_py()) if w])
                            for t in batch], pa.list_(pa.float64()))

    return weigh(text)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """From 0 to 1, higher for likelier toxic texts; a null text counts as empty."""
    signs = strongest(F.coalesce(text, F.lit("")), model)
    total = F.aggregate(F.zip_with(signs, F.lit(model.signs), lambda a, b: a * b), F.lit(model.base), lambda s, x: s + x)
    return 1 / (1 + F.exp(-total))


def in_training_part(doc_id: Column) -> Column:
    """Four fifths of all ids, by a checksum; the others are held out."""
    return _hash(doc_id) % 5 != 0
