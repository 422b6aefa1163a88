"""Prepare a corpus for training: from raw documents to vocabulary pieces.

Each stage takes the documents that the one before it kept, as a table in the cluster's
shared folder, so a run that loses executors only repeats tasks of the current stage.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.decontamination import without_contaminated
from starforge.llm.line_dedup import is_blank, without_repeated_lines
from starforge.llm.ngram_join import one_of_each_group
from starforge.llm.quality_classifier import fit_quality_model, score_documents
from starforge.llm.unigram_pieces import encoded_documents, read_vocabulary
from starforge.session import read_input, run_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier scores at 0.5 or more."""
    model = fit_quality_model(docs, read_input(spark, sf_dir, "labels"))
    return score_documents(docs, model).where("quality_score >= 0.5").drop("quality_score")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that earlier lines repeat; those left with blank lines only go."""
    left = without_repeated_lines(docs)
    has_text = F.exists(F.split("text", "\n"), lambda line: ~is_blank(line))
    return left.where((F.col("n_removed") == 0) | has_text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 percent of its runs of five words."""
    return one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten consecutive words of a benchmark item."""
    return without_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The vocabulary pieces of each document."""
    return encoded_documents(docs, read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near copies", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_passages),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table.  No documents give no rows; null texts are judged as empty ones."""
    docs = read_input(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
