"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage is a function of the session, the documents left by the stage before and the
folder with the other tables.  All stages but the last return documents with their
columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.benchmark_leaks import remove_leaks
from shoplens.llm.labelled import labelled_sample
from shoplens.llm.piece_bpe import encode_pieces
from shoplens.llm.quality_classifier import FtrlClassifier, score_quality
from shoplens.llm.queries import PIECE_BPE, table, tokenizer_file
from shoplens.llm.risk_controlled_rules import choose_cutoffs, judge_documents
from shoplens.llm.simhash_groups import keep_one_of_each_group
from shoplens.llm.text_measures import measure_texts
from shoplens.session import checkpoint_root, scratch_path

GOOD_SCORE = 0.7
SAMPLE_ROWS = 4000


def keep_good_scores(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on labelled documents scores under GOOD_SCORE."""
    rows = labelled_sample(docs, table(spark, sf_dir, "labels"), "quality", SAMPLE_ROWS)
    scored = score_quality(docs, FtrlClassifier().fit(rows), score_column="_quality")
    return scored.where(F.col("_quality") >= GOOD_SCORE).drop("_quality")


def keep_passing_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule whose cutoff is proven on labelled documents."""
    checkpoint_root(spark)
    measured = measure_texts(docs.select("doc_id", "lang", F.xxhash64("text").alias("_hash"), "text")).checkpoint()
    failed = (judge_documents(measured, choose_cutoffs(measured, table(spark, sf_dir, "labels")))
              .where(~F.col("kept")).select(F.col("doc_id").alias("_id"), "_hash", F.col("lang").alias("_lang")).distinct())
    return docs.join(failed, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash"))
                     & docs["lang"].eqNullSafe(F.col("_lang")), "left_anti")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    checkpoint_root(spark)
    return keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    checkpoint_root(spark)
    return remove_leaks(docs, table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back.

    The encoding takes U+2581 for a space, so texts that hold it come back with spaces.
    """
    model = tokenizer_file(PIECE_BPE)
    both = encode_pieces(docs.select("doc_id", "source", "lang", "text"), model, decoded_column="decoded")
    return both.select("doc_id", "source", "lang", "ids", F.size("ids").alias("n_tokens"),
                       (F.col("decoded") == F.translate(F.coalesce("text", F.lit("")), "▁", " ")).alias("restored"))


STAGES = [
    ("quality classifier", keep_good_scores),
    ("quality rules", keep_passing_rules),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; every stage's result is written and read back."""
    checkpoint_root(spark)
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
