"""Token ids on disk: byte planes of fixed-size id blocks, compressed plane by plane, with a chunk index.

``write_token_files`` encodes documents in ascending ``doc_id`` order. A folder holds two tables:

* ``chunks``: one row per chunk of whole documents. Its ids are cut into blocks of ``BLOCK_IDS``; each
  block is transposed into four byte planes (all lowest bytes, then all second bytes, ...), and each plane
  is compressed with zstandard. High planes are almost constant, so they shrink to nearly nothing.
  ``plane_sizes`` gives the compressed length of every plane, so a reader can seek to one block.
* ``index``: one row per chunk with its place in the whole id sequence.

Spark's Parquet writer commits both, so a lost executor leaves no half-written chunk behind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtstats.llm.word_pieces import pack_ids, split_words, word_pieces
from courtstats.session import limit_text_batches

BLOCK_IDS = 65_536
CHUNK_IDS = 8 * BLOCK_IDS

CHUNKS = pa.schema([
    ("file_no", pa.int32()), ("chunk_no", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int32())), ("plane_sizes", pa.list_(pa.int32())), ("planes", pa.binary()),
])
CHUNKS_DDL = ("file_no int, chunk_no int, n_ids long, doc_ids array<long>, doc_tokens array<int>, "
              "plane_sizes array<int>, planes binary")


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write them under ``path``, which must not exist yet.

    Every document ends with ``end_id``, also one whose text is null or empty. Null ids come first;
    rows with equal ids are ordered by text. Other columns are ignored.
    """

    limit_text_batches(docs)
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, file_no = word_pieces(tokenizer_json), TaskContext.get().partitionId()
        end, chunk_no, ids, doc_ids, sizes = pack_ids([end_id]), 0, bytearray(), [], []

        def chunk() -> pa.RecordBatch:
            plane_sizes, planes = to_planes(np.frombuffer(bytes(ids), "<u4"))
            row = {"file_no": file_no, "chunk_no": chunk_no, "n_ids": len(ids) // 4, "doc_ids": doc_ids,
                   "doc_tokens": sizes, "plane_sizes": plane_sizes, "planes": planes}
            return pa.RecordBatch.from_pylist([row], CHUNKS)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                encoded = b"".join(pieces.look_up(split_words(text.as_py()))) + end
                ids += encoded
                doc_ids.append(doc_id.as_py())
                sizes.append(len(encoded) // 4)
                if len(ids) >= 4 * CHUNK_IDS:
                    yield chunk()
                    chunk_no, ids, doc_ids, sizes = chunk_no + 1, bytearray(), [], []
        if doc_ids:
            yield chunk()

    spark = docs.sparkSession
    ordered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(pack, CHUNKS_DDL).write.option(
        "compression", "uncompressed").parquet(f"{path}/chunks")

    chunks = spark.read.schema(CHUNKS_DDL).parquet(f"{path}/chunks").select("file_no", "chunk_no", "n_ids")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda *order: F.coalesce(F.sum("n_ids").over(before.orderBy(*order)), F.lit(0))
    files = chunks.groupBy("file_no").agg(F.sum("n_ids").alias("n_ids")).select(
        "file_no", earlier("file_no").alias("_file_start"))  # one row per file
    in_file = F.sum("n_ids").over(before.partitionBy("file_no").orderBy("chunk_no"))
    chunks.withColumn("_in_file", F.coalesce(in_file, F.lit(0))).join(files, "file_no").select(
        "file_no", "chunk_no", "n_ids", (F.col("_file_start") + F.col("_in_file")).alias("first_id"),
    ).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` per document: ids of all documents before it, and its own ids, packed.

    ``ids`` holds little-endian unsigned 32-bit integers (``numpy.frombuffer(ids, '<u4')``).
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_planes(row["plane_sizes"], row["planes"], row["n_ids"])
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first_id"], pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    names=["doc_id", "start", "ids"])

    chunks = spark.read.schema(CHUNKS_DDL).parquet(f"{path}/chunks").drop("n_ids")
    index = spark.read.schema("file_no int, chunk_no int, n_ids long, first_id long").parquet(f"{path}/index")
    return chunks.join(index, ["file_no", "chunk_no"]).mapInArrow(unpack, "doc_id long, start long, ids binary")


def to_planes(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Compressed byte planes of each block of ``ids``, and their lengths (four per block)."""
    press = zstandard.ZstdCompressor(level=3)
    blocks = (ids[i:i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS))
    planes = [press.compress(p.tobytes()) for block in blocks for p in block.view("u1").reshape(-1, 4).T]
    return [len(p) for p in planes], b"".join(planes)


def from_planes(sizes: list[int], planes: bytes, n_ids: int) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    press, ids, at = zstandard.ZstdDecompressor(), np.empty((n_ids, 4), "u1"), 0
    for k, size in enumerate(sizes):
        plane = np.frombuffer(press.decompress(planes[at:at + size]), "u1")
        first = k // 4 * BLOCK_IDS
        ids[first:first + len(plane), k % 4] = plane
        at += size
    return ids.reshape(-1).view("<u4")
