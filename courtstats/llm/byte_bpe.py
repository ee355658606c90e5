"""Byte-level BPE encoding and decoding through a sentencepiece model made from a rank file.

The model is serialised straight from the vocabulary: every token's bytes are mapped to characters, its
score is its negative rank, and text is left as it is. Merging the pair of highest score is then merging
the pair of lowest rank. Each match of the split pattern is encoded by itself, once per distinct match;
decoding maps ids back to their bytes.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstats.llm.word_pieces import WORDS_KEPT, Remembered, pack_ids
from courtstats.session import limit_text_batches

#: The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No match of the pattern goes on past such a space, and what follows it doesn't change what comes before.
SAFE_CUT = re.compile(r" (?=\S)")
BYTE_TO_CHAR = {b: 0x100 + b for b in range(256)}


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes -> rank, from a file of base64 tokens and ranks."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


def as_characters(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_TO_CHAR)


def piece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks (which must run from 0 without gaps)."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    for rank, token in enumerate(sorted(ranks, key=ranks.get)):
        if ranks[token] != rank:
            raise ValueError(f"no token has rank {rank}")
        model.pieces.add(piece=as_characters(token), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=pb.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = pb.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(ranks)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encodes texts to packed ids and decodes them."""

    def __init__(self, rank_file: bytes):
        import regex
        import sentencepiece

        ranks = read_ranks(rank_file)
        self.tokens = sorted(ranks, key=ranks.get)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=piece_model(ranks))
        self.split = regex.compile(SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(
            r"\S", r"\P{White_Space}")).findall
        self.known = Remembered(self.encode_parts, 2 * WORDS_KEPT)

    def encode(self, text: str) -> bytes:
        first, *rest = SAFE_CUT.split(text)
        return b"".join(self.known.look_up([first, *(" " + part for part in rest)]))

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        matches = [self.split(part) for part in parts]
        pieces = [as_characters(m.encode()) for found in matches for m in found]
        ids = iter(self.model.encode(pieces, num_threads=1) if pieces else ())
        return [pack_ids([i for _ in found for i in next(ids)]) for found in matches]

    def decode(self, ids: bytes) -> bytes:
        return b"".join([self.tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


@functools.lru_cache(maxsize=1)
def byte_bpe(rank_file: bytes) -> ByteBpe:
    """One instance per Python worker, kept between tasks."""
    return ByteBpe(rank_file)


def encode_texts(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs`` (``doc_id``, ``text``).

    ``ids`` packs little-endian unsigned 32-bit integers (``numpy.frombuffer(ids, '<u4')``); a null or
    empty text has none. Repeated rows give a row each; other columns are ignored.
    """

    limit_text_batches(docs)
    @F.arrow_udf("binary")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = byte_bpe(rank_file)
        for batch in texts:
            yield pa.array([bpe.encode(text.as_py()) for text in batch], pa.binary())
        bpe.known.forget()  # the worker may wait or do other work from here on

    return docs.select("doc_id", encode(F.coalesce("text", F.lit(""))).alias("ids"))


def decode_ids(ids: Column, rank_file: bytes) -> Column:
    """The bytes that packed ``ids`` stand for; null for null."""

    @F.arrow_udf("binary")
    def decode(packed: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = byte_bpe(rank_file)
        for batch in packed:
            yield pa.array([None if not x.is_valid else bpe.decode(x.as_py()) for x in batch], pa.binary())

    return decode(ids)
