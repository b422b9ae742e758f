"""Corpus preprocessing pipeline: toxicity filtering, near-duplicate removal, substring deduplication, benchmark
decontamination and tokenization.

Each stage takes a session, the previous stage's output and the data directory. All but the last preserve the input
columns. Every stage handles null, empty and very long texts, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from viatico.llm import decontamination, jaccard, substring_dedup, toxicity
from viatico.llm.queries import read_table, token_digests, train_toxicity_tagger
from viatico.llm.runtime import CheckpointStore


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a tagger on these documents' labels and drop documents with a toxic span. Without labels, keep all rows."""
    return toxicity.drop_toxic(docs, train_toxicity_tagger(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the smallest id in each cluster.

    Exact duplicate rows are reduced to one copy.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and recompute ``n_chars``. No rows are dropped."""
    deduped_df = substring_dedup.remove_repeats(docs, min_length=50)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in deduped_df.columns
        else deduped_df
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, with digests of the ids and of the decoded text."""
    return token_digests(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoints = CheckpointStore(spark)
    for _, stage in STAGES:
        docs = checkpoints.save(stage(spark, docs, sf_dir))
    return docs
