"""The corpus operators applied to whole stored tables: each function takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm import backoff, bpe, mixing, phrases, quality, simhash, spans, token_files, topk, toxicity
from pagepulse.sources.tables import read_table
from pagepulse.storage import new_folder


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the current policy for every document."""
    entries = quality.ledger(read_table(spark, data_dir, "documents"))
    return entries.select(
        "doc.doc_id",
        *(c for c in entries.columns if c != "doc"),
        (~quality.passes("base")).alias("base_failed"),
        quality.passes("v1").alias("kept"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix as large as the corpus, in random order, in which small sources are lifted."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(mixing.source_sizes(docs)))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and checksum, read back from freshly written token files."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, bpe.tokenizer_definition())
    return token_files.read_token_files(spark, path, digests_only=True)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, radius=2)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    cleaned = spans.remove_repeated_spans(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_sentences", "n_removed", (F.col("n_removed") > 0).alias("changed"), "text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document."""
    return bpe.encode_and_decode(read_table(spark, data_dir, "documents"), bpe.tokenizer_definition(), outputs=())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = topk.whole_numbers(read_table(spark, data_dir, "embeddings"))
    return topk.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one fold of five takes no part in learning."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.fit(docs, labels.where(~toxicity.in_fold("doc_id", 5)))
    return toxicity.score(docs, model).withColumn("held_out", toxicity.in_fold("doc_id", 5))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; one fold of ten takes no part in learning."""
    return backoff.score_texts(read_table(spark, data_dir, "documents"), toxicity.in_fold("doc_id", 10))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of two and three words in each language that stand together most distinctly."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))
