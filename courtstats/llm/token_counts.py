"""Token counts per document, without building the documents' id lists.

Each task counts the pieces of every distinct word once, joins those counts to the word frequencies of
each document and sums. Nothing is shuffled: a document's count depends on its own text only, and a
dictionary shared by the cluster would cost a shuffle of every (document, word) pair.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstats.llm.word_pieces import WordPieces, split_words, word_pieces
from courtstats.session import limit_text_batches


def count_tokens(docs: DataFrame, tokenizer_json: str, token_limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (``doc_id``, ``text``).

    A null text counts as empty: 0 bytes and 0 tokens. Repeated rows and null ids give a row each; an
    empty table gives an empty result; other columns are ignored.
    """

    limit_text_batches(docs)
    @F.arrow_udf("long")
    def pieces_in(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = word_pieces(tokenizer_json)
        for batch in texts:
            yield pa.array([_count(text.as_py(), pieces) for text in batch], pa.int64())

    text = F.coalesce("text", F.lit(""))
    return (
        docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), pieces_in(text).alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > token_limit)
    )


def _count(text: str, pieces: WordPieces) -> int:
    frequencies = Counter(split_words(text))
    packed = pieces.look_up(list(frequencies))
    return sum(len(ids) * n for ids, n in zip(packed, frequencies.values())) // 4
