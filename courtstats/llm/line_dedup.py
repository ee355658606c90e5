"""Removal of repeated runs of lines across a corpus, exactly, with winnowing to find candidates.

A line ends at a line feed or after a full stop and a space, so that passages set within a paragraph are found
too. A run is the fewest whole lines that make up ``min_words`` words, counted on from a line or back from one;
a repeated passage of that many words consists of repeated runs. Every run but the first of its kind in the
corpus is deleted.

Most runs stand in one place only. They are sorted out by fingerprints before the runs are compared: the lines
that make up ``GRAM_WORDS`` words are hashed together at every line, and the smallest hash within a run is its
fingerprint. Equal runs have equal fingerprints.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstats.llm.jaccard_join import BASE, BASE_INVERSE, mixed
from courtstats.session import limit_text_batches, written

GRAM_WORDS = 12
LINE_END = re.compile(r"(?<=\n)|(?<=\. )")
RUN = pa.struct([("run", pa.int64()), ("from", pa.int32()), ("to", pa.int32())])
FINGERPRINTS = pa.schema([("doc_id", pa.int64()), ("copy", pa.int64()), ("print", pa.int64()), ("runs", pa.list_(RUN))])
FINGERPRINTS_DDL = "doc_id long, copy long, print long, runs array<struct<run: long, from: int, to: int>>"


def split_lines(text: str) -> list[str]:
    """The lines of a text with their ends; joined they give the text."""
    if "\0" in text:
        return LINE_END.split(text)
    return text.replace("\n", "\n\0").replace(". ", ". \0").split("\0")


def find_runs(text: str, min_words: int) -> np.ndarray:
    """Rows of ``fingerprint, hash, first line, line after the last`` of all runs, sorted by fingerprint."""
    lines = [line.strip() for line in split_lines(text)]
    words = np.cumsum([0] + [len(line.split()) for line in lines])
    if words[-1] < min_words:
        return np.empty((0, 4), "i8")
    hashes = np.array([xxhash.xxh64_intdigest(line) for line in lines], "u8")
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(hashes * np.cumprod(np.full(len(lines), BASE)), dtype="u8")])
    inverse = np.cumprod(np.full(len(lines), BASE_INVERSE))

    def joined(first: np.ndarray, past: np.ndarray) -> np.ndarray:
        return mixed((sums[past] - sums[first]) * inverse[first])

    gram_ends = np.searchsorted(words, words[:-1] + min(GRAM_WORDS, min_words))
    gram_ends = gram_ends[gram_ends <= len(lines)]
    grams = joined(np.arange(len(gram_ends)), gram_ends)
    ends = np.searchsorted(words, words[:-1] + min_words)
    ends = ends[ends <= len(lines)]
    starts = np.arange(len(ends))
    within = np.column_stack([starts, np.searchsorted(gram_ends, ends, "right")]).ravel()
    prints = np.minimum.reduceat(np.append(grams, grams[-1:]), within)[::2]

    back = np.searchsorted(words, words[1:] - min_words, "right") - 1  # first lines of the runs that end at each line
    past = np.flatnonzero(back >= 0) + 1
    back = back[past - 1]
    other = ends[back] != past
    first, past = np.concatenate([starts, back[other]]), np.concatenate([ends, past[other]])
    found = np.column_stack([prints[first].view("i8"), joined(first, past).view("i8"), first, past])
    return found[np.argsort(found[:, 0], kind="stable")]


def drop_repeated_lines(docs: DataFrame, min_words: int = 50, keep_columns: bool = False) -> DataFrame:
    """``doc_id, text, n_removed``: every row of ``docs`` without the runs of lines that stand earlier.

    Earlier means in a document with a smaller ``doc_id`` (nulls first), in another text under the same id
    with a smaller hash, or further up in the same text. ``n_removed`` counts the lines removed. Rows that
    repeat one document as a whole, id and text, stay alike. A null text stays null. Other columns are
    dropped, or kept with ``keep_columns``; ``n_removed`` then replaces a column of that name.
    """
    limit_text_batches(docs)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("copy"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_runs(text.as_py(), min_words) for text in batch.column(1)]
            row = np.repeat(np.arange(len(found)), [len(f) for f in found])
            prints, runs, first, past = np.concatenate([np.empty((0, 4), "i8"), *found]).T
            new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(prints, prepend=0) != 0))
            listed = pa.StructArray.from_arrays(
                [pa.array(runs), pa.array(first.astype("i4")), pa.array(past.astype("i4"))], fields=list(RUN))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row[new])), batch.column(2).take(pa.array(row[new])), pa.array(prints[new]),
                 pa.ListArray.from_arrays(pa.array(np.append(new, len(row)).astype("i4")), listed)], schema=FINGERPRINTS)

    prints = written(texts.where(F.length("text") > 0).mapInArrow(find, FINGERPRINTS_DDL), "fingerprints")
    within_text = F.size(F.array_distinct("runs.run")) < F.size("runs")
    repeated = written(prints.groupBy("print").agg(F.count("*").alias("n"), F.max(within_text).alias("within")).where(
        "n > 1 or within").select("print"), "repeated-fingerprints")  # tables by themselves let joins split hot keys
    runs = written(prints.join(repeated, "print", "left_semi").select("doc_id", "copy", F.inline("runs")), "runs")
    place = F.struct("doc_id", "copy", "from")
    first = written(runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).where(
        ~F.col("first").eqNullSafe(F.col("last"))).select("run", "first"), "first-places")
    # A run that overlaps with its first place leaves that whole.
    same_text = F.struct("doc_id", "copy").eqNullSafe(F.struct("first.doc_id", "first.copy"))
    start = F.when(same_text, F.greatest("from", F.col("first.from") + F.col("to") - F.col("from"))).otherwise(F.col("from"))
    matches = runs.join(first, "run").where(~place.eqNullSafe(F.col("first"))).select(
        "doc_id", "copy", start.alias("from"), "to")
    ranges = matches.groupBy("doc_id", "copy").agg(F.collect_set(F.struct("from", "to")).alias("ranges"))
    known = ranges.select(F.struct("doc_id", "copy").alias("_key"), F.col("ranges").alias("_ranges"))
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_removed")] if keep_columns else []
    key = F.struct("doc_id", F.xxhash64("text").alias("copy"))
    joined = docs.select("doc_id", "text", *others, key.alias("_text_key")).join(
        known, F.col("_text_key").eqNullSafe(F.col("_key")), "left")
    kept = F.when(F.col("_ranges").isNull(), F.struct("text", F.lit(0).alias("n_removed"))).otherwise(
        _without(F.col("text"), F.col("_ranges")))
    return joined.select("doc_id", *others, kept.alias("_kept")).select("doc_id", "_kept.*", *others)


def _without(text: Column, ranges: Column) -> Column:
    @F.arrow_udf("struct<text:string,n_removed:int>")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = [(t.as_py(), 0) if not r.is_valid else remove(t.as_py(), r.as_py())
                for t, r in zip(texts, ranges)]
        return pa.array([{"text": t, "n_removed": n} for t, n in rows],
                        pa.struct([("text", pa.string()), ("n_removed", pa.int32())]))

    return cut(text, ranges)


def remove(text: str, ranges: list[dict[str, int]]) -> tuple[str, int]:
    """The text without the lines in ``ranges``, and their number."""
    lines = split_lines(text)
    keep = np.ones(len(lines), bool)
    for r in ranges:
        keep[r["from"]:r["to"]] = False
    return "".join(line for line, kept in zip(lines, keep) if kept), int((~keep).sum())
