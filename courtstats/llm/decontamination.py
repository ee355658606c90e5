"""Documents that contain items of a benchmark, retrieved with BM25 and verified word by word.

The benchmark is the small side: its items form an inverted index with every word's highest weight in each
block of items. Documents are cut into overlapping passages, and each passage queries the index by block-max WAND
for all items that score above a threshold. Scores are parts of the score that the item itself would get, so
one threshold serves long and short items. Found items are verified by the runs of words they share.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstats.session import limit_text_batches, written

K1, B = 1.2, 0.75
BLOCKS = 64  # the items are cut into so many blocks at most
ITEMS_AT_ONCE = 20_000  # items in one index; more are searched in further passes over the documents
RUN = 5  # words in the runs that verify an item
NOT_IN_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words: letters, digits and everything beyond ASCII, as UTF-8."""
    return (text or "").lower().encode().translate(NOT_IN_WORDS).split()


@dataclass(frozen=True)
class Statistics:
    """What weights depend on, counted over all items: how many hold each word, and how many words they have."""

    items: int
    mean_words: float
    longest: int
    frequency: dict[bytes, int]


class ItemIndex:
    """An inverted index of benchmark items with normalised BM25 weights, cut into blocks of items.

    ``block_most[word, block]`` is the word's highest weight in a block. ``known`` covers all items, also those of
    other indexes, so an item scores the same in whichever index it is.
    """

    def __init__(self, items: list[tuple[int, str]], known: Statistics):
        self.ids = [item_id for item_id, _ in items]
        words = [words_of(text) for _, text in items]
        self.parts = [question_and_answer(text) for _, text in items]
        self.longest, frequency, mean = known.longest, known.frequency, max(1.0, known.mean_words)
        self.number = {w: k for k, w in enumerate(frequency)}
        self.block_most = np.zeros((len(frequency), min(BLOCKS, max(1, len(words)))))
        self.postings: dict[tuple[int, int], list[tuple[int, float]]] = defaultdict(list)
        for item, of_item in enumerate(words):
            weights = {w: math.log(1 + (known.items - frequency[w] + 0.5) / (frequency[w] + 0.5))
                       * n * (K1 + 1) / (n + K1 * (1 - B + B * len(of_item) / mean)) for w, n in Counter(of_item).items()}
            whole, block = sum(weights.values()), item * self.block_most.shape[1] // len(words)
            for w, weight in weights.items():
                word = self.number[w]
                self.postings[word, block].append((item, weight / whole))
                self.block_most[word, block] = max(self.block_most[word, block], weight / whole)

    def above(self, query: np.ndarray, threshold: float) -> dict[int, float]:
        """Every item (by its place) whose score for the distinct query words reaches ``threshold``."""
        found: dict[int, float] = {}
        for block in np.flatnonzero(self.block_most[query].sum(0) >= threshold - 1e-9).tolist():
            found |= self._above_in(block, query, threshold)
        return found

    def _above_in(self, block: int, query: np.ndarray, threshold: float) -> dict[int, float]:
        """WAND over one block: items are scored only where the words that may hold them can reach the threshold."""
        lists = [(self.block_most[w, block], self.postings[w, block]) for w in query.tolist()
                 if self.block_most[w, block]]
        cursors = sorted([postings[0][0], k, 0] for k, (_, postings) in enumerate(lists))  # item, list, place
        found = {}
        while cursors:
            bound = 0.0
            for item, k, _ in cursors:
                bound += lists[k][0]
                if bound >= threshold - 1e-9:
                    break
            else:
                break
            score, left = 0.0, []
            for cursor in cursors:
                postings = lists[cursor[1]][1]
                while cursor[2] < len(postings) and postings[cursor[2]][0] < item:
                    cursor[2] += 1
                if cursor[2] < len(postings) and postings[cursor[2]][0] == item:
                    score += postings[cursor[2]][1]
                    cursor[2] += 1
                if cursor[2] < len(postings):
                    cursor[0] = postings[cursor[2]][0]
                    left.append(cursor)
            cursors = sorted(left)
            if score >= threshold:
                found[item] = score
        return found


def question_and_answer(text: str | None) -> list[set[tuple[bytes, ...]]]:
    """The word runs of an item's question and of its answer (what follows the last question mark or line feed).

    A text without such a place is a question without an answer.
    """
    text = (text or "").strip()
    cut = max(text.rfind("?"), text.rfind("\n")) + 1
    return [runs_of(words) for part in (text[:cut], text[cut:]) if (words := words_of(part))]


def runs_of(words: list[bytes]) -> set[tuple[bytes, ...]]:
    """All runs of ``RUN`` words; the whole sequence where it is shorter."""
    size = min(RUN, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def contained(part: set[tuple[bytes, ...]], passage: list[bytes]) -> float:
    """How much of an item's part stands in a passage."""
    size = len(next(iter(part)))
    there = {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)}
    return len(part & there) / len(part)


def find_leaks(text: str, index: ItemIndex, threshold: float, overlap: float) -> dict[int, tuple[float, float]]:
    """Item number -> best score and overlap among the text's passages that hold the item."""
    words, size = words_of(text), index.longest
    if not words or not size:
        return {}
    numbers = np.fromiter(map(index.number.get, words, repeat(-1)), int, len(words))
    found: dict[int, tuple[float, float]] = {}
    for start in range(0, max(1, len(words) - size), size):  # passages of 2 * size words hold any item whole
        query = np.unique(numbers[start:start + 2 * size])
        query, passage = query[query >= 0], words[start:start + 2 * size]
        for item, score in index.above(query, threshold).items():
            shared = min(contained(part, passage) for part in index.parts[item])
            if shared >= overlap:
                found[item] = max(found.get(item, (0.0, 0.0)), (score, shared))
    return found


def find_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.5) -> DataFrame:
    """``doc_id, item_id, score, overlap``: every benchmark item found in a document.

    ``docs`` holds ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``. ``score`` is the part of
    the item's own BM25 score that the best passage reaches (at least ``threshold``); ``overlap`` the least
    part of the question's and the answer's word runs that stand there (at least ``overlap``). Null and
    empty texts match nothing. Repeated rows of ``docs`` are found each, those of ``benchmark`` too; other
    columns are ignored. Items are searched ``ITEMS_AT_ONCE`` at a time, which bounds what tasks hold; word
    frequencies and lengths are counted over all items first, so results don't depend on how many passes there are.
    """
    limit_text_batches(docs)
    items = benchmark.select("item_id", "text").where(F.length(F.trim("text")) > 0)
    n_items = items.count()
    passes = max(1, -(-n_items // ITEMS_AT_ONCE))
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    words = written(items.select(number.cast("int").alias("pass"), "text").mapInArrow(
        _item_words, "pass int, words array<binary>"), "item-words")
    mean, longest = words.agg(F.coalesce(F.avg(F.size("words")), F.lit(0.0)), F.coalesce(F.max(F.size("words")), F.lit(0))).first()
    each = words.select("pass", F.explode(F.array_distinct("words")).alias("word"))
    frequency = written(each.groupBy("word").agg(F.count("*").alias("n"), F.collect_set("pass").alias("passes")), "item-word-counts")
    docs, found = docs.select("doc_id", "text").where(F.length("text") > 0), None
    for k in range(passes):
        some = items.where(number == k).collect()
        of_some = frequency.where(F.array_contains("passes", k)).select("word", "n").collect()  # words of these items
        known = Statistics(n_items, mean, longest, {bytes(word): n for word, n in of_some})
        part = docs.mapInArrow(_searcher([tuple(r) for r in some], known, threshold, overlap),
                               "doc_id long, item_id long, score double, overlap double")
        found = part if found is None else found.unionAll(part)
    return found


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [words_of(text) for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.binary()))], names=["pass", "words"])


def _searcher(items: list[tuple[int, str]], known: Statistics, threshold: float, overlap: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items, known)
        for batch in batches:
            rows = [(doc_id.as_py(), index.ids[item], score, shared)
                    for doc_id, text in zip(batch.column(0), batch.column(1))
                    for item, (score, shared) in sorted(find_leaks(text.as_py(), index, threshold, overlap).items())]
            columns = list(zip(*rows)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                names=["doc_id", "item_id", "score", "overlap"])

    return search
