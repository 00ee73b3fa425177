"""The package's operations over whole tables, with production settings.

Every function takes the session and the folder that holds the Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.benchmark_leaks import find_leaks
from shoplens.llm.chat_perspectives import rotate_perspectives
from shoplens.llm.labelled import fold, labelled_sample
from shoplens.llm.piece_bpe import encode_pieces, piece_digests
from shoplens.llm.quality_classifier import FtrlClassifier, score_quality
from shoplens.llm.rendezvous_shards import assign_shards, number_slots, winning_shard
from shoplens.llm.risk_controlled_rules import choose_cutoffs, judge_documents
from shoplens.llm.sequence_packing import cut_documents, pack_pieces
from shoplens.llm.simhash_groups import near_duplicate_groups
from shoplens.llm.text_measures import measure_texts
from shoplens.llm.token_alignment import align_documents, rate_alignments
from shoplens.llm.token_files import read_token_files, write_token_files
from shoplens.llm.toxicity_network import ToxicityNetwork, score_toxicity
from shoplens.llm.warc_bundles import mark_revisits, read_archives, write_archives
from shoplens.session import checkpoint_root, scratch_path

SHARDS = {shard: 1.0 for shard in range(16)}
WORD_BPE, BYTE_BPE, PIECE_BPE = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"
END_OF_DOCUMENT = 1


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's path in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered once for each participant, with target masks."""
    return rotate_perspectives(table(spark, data_dir, "conversations"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 16, its slot there, and its shard if there were 17.

    Size is the text's UTF-8 bytes plus 1; a document's shard depends on doc_id alone.
    """
    docs = table(spark, data_dir, "documents")
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"),
                       F.crc32(data).alias("text_crc32"), F.lit("key").alias("law"))
    grown = winning_shard([F.col("doc_id")], SHARDS | {len(SHARDS): 1.0}).cast("int")
    return (number_slots(assign_shards(rows, ["doc_id"], SHARDS)).withColumn("grown_shard", grown)
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and describe each document as read back from them."""
    checkpoint_root(spark)
    manifest = write_token_files(table(spark, data_dir, "documents"), scratch_path(spark, "token-files"),
                                 tokenizer_file(WORD_BPE), END_OF_DOCUMENT)
    return read_token_files(manifest.checkpoint())


def packed_documents(spark: SparkSession, data_dir: str, length: int = 2048) -> DataFrame:
    """Every document's pieces and their places in training sequences of ``length`` ids."""
    checkpoint_root(spark)
    pieces = cut_documents(table(spark, data_dir, "documents"), tokenizer_file(WORD_BPE), END_OF_DOCUMENT, length)
    described = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(described.checkpoint(), length)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id of its near-duplicate group."""
    checkpoint_root(spark)
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the SentencePiece model, decode it again, and return digests of both."""
    model = tokenizer_file(PIECE_BPE)
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return piece_digests(encode_pieces(docs, model, decoded_column="decoded"))


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the ids of the byte-level and the SentencePiece tokenizer match in every document."""
    aligned = align_documents(table(spark, data_dir, "documents"), tokenizer_file(BYTE_BPE), tokenizer_file(PIECE_BPE))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    path = scratch_path(spark, "alignments")
    aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "links",
                   digest.alias("groups_sha256")).write.parquet(path)
    return rate_alignments(spark.read.parquet(path), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC records in seekable archives and describe each record as read back."""
    checkpoint_root(spark)
    index = write_archives(mark_revisits(table(spark, data_dir, "pages")), scratch_path(spark, "archives"))
    return read_archives(index.checkpoint())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of each item found."""
    checkpoint_root(spark)
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form counts of every document and whether it passes rules proven on labelled documents."""
    checkpoint_root(spark)
    measured = measure_texts(table(spark, data_dir, "documents").select("doc_id", "lang", "text")).checkpoint()
    judged = judge_documents(measured, choose_cutoffs(measured, table(spark, data_dir, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failed_rules")


def document_quality_scores(spark: SparkSession, data_dir: str, sample_rows: int = 4000) -> DataFrame:
    """Score every document's quality with a model of at most ``sample_rows`` labelled documents.

    Documents of fold 2 of 4 are held out of the training.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 4) == 2
    rows = labelled_sample(docs, table(spark, data_dir, "labels").where(~held_out), "quality", sample_rows)
    scored = score_quality(docs, FtrlClassifier().fit(rows))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str, sample_rows: int = 6000) -> DataFrame:
    """Score every document's toxicity with a network of at most ``sample_rows`` labelled documents.

    Documents of fold 0 of 5 are held out of the training.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    rows = labelled_sample(docs, table(spark, data_dir, "labels").where(~held_out), "toxic", sample_rows)
    scored = score_toxicity(docs, ToxicityNetwork().fit(rows))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
