"""The corpus pipeline from end to end, and every text job on tables without rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starforge.llm import contextual_identifiers, decontamination, embedding_whitening, exact_copies, html_extraction, line_dedup
from starforge.llm import ngram_join, quality_classifier, quality_rules, ranked_search, token_counts, unigram_pieces, url_filters

JOBS = [
    corpus_pipeline.run, decontamination.run_benchmark_contamination, quality_rules.run_quality_rules,
    contextual_identifiers.run_identifier_spans, quality_classifier.run_quality_scores, url_filters.run_url_verdicts,
    line_dedup.run_line_dedup, html_extraction.run_page_texts, ngram_join.run_ngram_groups, unigram_pieces.run_piece_encoding,
    token_counts.run_token_totals, exact_copies.run_exact_copies, embedding_whitening.run_whitened_embeddings,
    ranked_search.run_ranked_search,
]


@pytest.fixture(scope="module")
def vocabulary():
    return unigram_pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def empty_tables(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        spark.read.parquet(os.path.join(data_root, "odd", f"{name}.parquet")).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: f"{job.__module__.split('.')[-1]}-{job.__name__}")
def test_tables_without_rows_give_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).count() == 0


def test_pieces_and_texts_keep_other_columns(spark, vocabulary):
    texts = [None, "", "  two  spaces ", "naïve 你好 \x00 ▁ \n end", "x" * 200_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("a.b", F.lit(1))
    encoded = unigram_pieces.encode_texts(rows, vocabulary)
    assert encoded.columns == ["id", "text", "a.b", "pieces"]
    decoded = unigram_pieces.decode_pieces(encoded.drop("text"), vocabulary).orderBy("id").collect()
    assert [r.text for r in decoded] == texts and all(r["a.b"] == 1 for r in decoded)


def test_pipeline_leaves_distinct_clean_documents(spark, data_root, vocabulary):
    folder = os.path.join(data_root, "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.where("not restored").count() == 0
    texts = unigram_pieces.decode_pieces(out, vocabulary).select("doc_id", "text")
    n = texts.count()
    assert 0 < n < documents.count()
    assert texts.join(documents, "doc_id", "left_semi").count() == texts.select("doc_id").distinct().count() == n
    assert line_dedup.without_repeated_lines(texts).where("n_removed > 0").count() == 0
    groups = ngram_join.similar_groups(texts).where("n_shingles > 0")
    assert groups.select("component_id").distinct().count() == groups.count()
    assert decontamination.without_contaminated(texts, spark.read.parquet(f"{folder}/benchmark.parquet")).count() == n
