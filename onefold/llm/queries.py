"""Queries that run each operator on a full table, as functions of `(spark, data_dir)`.

The data directory contains `documents.parquet`, `labels.parquet` and `embeddings.parquet`. The
classifiers hold out a fixed fold of documents from training so their accuracy can be evaluated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onefold.llm import byte_bpe
from onefold.llm.exact_search import exact_top_k, quantize
from onefold.llm.graph_search import build_graph_index, search_graph_index
from onefold.llm.language import identify_language, train_language_model
from onefold.llm.licenses import scan_licenses
from onefold.llm.likelihood import score_corpus, tokenize_corpus, train_masked_model
from onefold.llm.mixing import assign_round_robin_weights, plan_mix
from onefold.llm.near_duplicates import find_near_duplicate_groups
from onefold.llm.toxicity import score_toxicity, train_toxicity_model

# Mixing weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 matches among all vectors for every 100th vector, by quantized inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=1024)
    return exact_top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for every 20th vector, using a graph index of all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_graph_index(
        build_graph_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    predictions = identify_language(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded bytes."""
    return byte_bpe.encode_with_checksums(
        read_table(spark, data_dir, "documents"), byte_bpe.Vocabulary.load()
    ).drop("ids")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model, threshold=0.7).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        F.col("is_toxic").cast("int").alias("predicted"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, their strictest terms and the matching sentences."""
    scanned_docs = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned_docs.select(
        "doc_id", "licenses", "license_terms", "license_sentences"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words each document contributes to a corpus-sized mix, capped at three epochs per source."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs,
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        budget_share=1.0,
        max_epochs=3,
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-likelihood and pseudo-perplexity under a model trained on the full corpus."""
    corpus = tokenize_corpus(read_table(spark, data_dir, "documents"))
    return score_corpus(corpus, train_masked_model(corpus))


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
