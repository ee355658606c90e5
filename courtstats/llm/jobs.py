"""Ready-made queries over a folder of corpus tables: ``documents``, ``benchmark``, ``embeddings``, ``labels``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtstats.llm import (
    byte_bpe,
    decontamination,
    hard_negatives,
    jaccard_join,
    license_scan,
    line_dedup,
    personal_data,
    secret_scan,
    token_counts,
    token_files,
    toxicity,
    vector_forest,
    whitening,
)
from courtstats.llm.vectors import on_grid
from courtstats.llm.word_pieces import read_vocabulary
from courtstats.session import scratch_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has, and whether it exceeds a context of 2048."""
    vocabulary = read_vocabulary("word_bpe_49k.json").decode()
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), vocabulary)


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licences each document names, and where its licence notices start."""
    scanned = license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))
    notices = F.filter("matches", lambda m: m["notice"])
    starts = F.flatten(F.transform(notices, lambda m: m["starts"]))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return scanned.select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        labels(notices).alias("base_labels"), labels(F.col("matches")).alias("labels"), "score",
    )


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read them back: each document's place, length and checksum."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path,
                                  read_vocabulary("word_bpe_49k.json").decode(), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", _packed_length("ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def run_byte_bpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to byte-level BPE ids and decode them again: digests of both."""
    ranks = read_vocabulary("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(read_table(spark, tables_dir, "documents"), ranks)
    return encoded.select("doc_id", _packed_length("ids").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each common kind every document holds, and the spans of all kinds."""
    scanned = secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"))
    common = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return scanned.select("doc_id", *[_count("spans", kind) for kind in ("assign", "access", "hex")],
                          F.sha2(_listed(common), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much personal data of each exact kind every document holds, and the spans of all kinds."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *[_count("exact", kind) for kind in personal_data.BASE_KINDS],
                        F.sha2(_listed(F.col("exact")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def _packed_length(ids: str) -> Column:
    return F.expr(f"octet_length({ids}) div 4").cast("long")


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_forest.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def run_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items stand in which documents."""
    return decontamination.find_contaminated(read_table(spark, tables_dir, "documents"),
                                             read_table(spark, tables_dir, "benchmark"))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model that never saw the held-out fifth of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    trains = toxicity.in_training_part(F.col("doc_id"))
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels").where(trains))
    return docs.select("doc_id", F.coalesce(~trains, F.lit(False)).alias("held_out"),
                       toxicity.toxicity_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def run_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that stand in earlier documents."""
    return line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents"))


def run_jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 per cent."""
    return jaccard_join.link_similar(read_table(spark, tables_dir, "documents"))


def run_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the four leading components of the corpus, scaled to unit variance."""
    whitened = whitening.whiten(read_table(spark, tables_dir, "embeddings"), components=4)
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))


def run_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near misses of other labels for every hundredth vector; every seventh row's label is set one higher first."""
    vectors = read_table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(
        vectors.select("vec_id", label.alias("label"), on_grid(F.col("embedding")).alias("x")), F.col("vec_id") % 100 == 0)
