"""Corpus operators with their production settings, each taking a SparkSession and a data directory.

The directory has one ``NAME.parquet`` for each of ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url). See each operator's docstring for edge cases.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    when,
)
from pyspark.sql.types import StructType

from viatico.llm import (
    bpe,
    decontamination,
    jaccard,
    katz,
    licenses,
    quality,
    substring_dedup,
    toxicity,
    urls,
)
from viatico.llm.runtime import CheckpointStore, limit_arrow_batch_size
from viatico.session import create_local_df

TOKENIZER_FILE = "byte_bpe_50k.json"

SITE_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

# URL patterns for pages that have no useful training text or that duplicate another page.
BLOCKED_PATTERNS = """
    /login^ /logout^ /signin^ /signup^ /register^ /wp-admin/ /wp-login.php^ /password^*reset^ /cart^ /checkout^
    ^add-to-cart= /search?*q= /tag/*/page/ ^sessionid= ^phpsessid= ;jsessionid= ^replytocom= ^print=1^ ^page=*&ref=
    /ads/ /adserver/ /banner/*/click^ ^affiliate_id= /redirect?*url= ^casino^ ^porn^ ^xxx^ ^warez^ ^keygen^
    .torrent^ .exe^ .apk^ /cgi-bin/ /calendar/*^month= /unsubscribe^
""".split()
ALLOWED_PATTERNS = ["/documentation/*/login^", "/encyclopedia/*casino^"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(n_folds: int) -> Column:
    """Return whether a row is in the holdout fold, one of ``n_folds``. Rows with a null id are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == 0, lit(True)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document, using thresholds that reject at most 5% of good documents per language."""
    return quality.evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Katz trigram model trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    with CheckpointStore(spark) as checkpoints:
        model = katz.train_katz(docs.filter(~is_held_out(10)), checkpoints, order=3)
        scores = katz.score_texts(docs, model)
    return scores.select(
        *("doc_id", is_held_out(10).alias("held_out"), "n_tokens", "n_known"),
        *(
            lit(model.n_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        ),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 85% Jaccard similarity on four-word shingles, and count each one's matches."""
    return jaccard.similarity_classes(
        read_table(spark, data_dir, "documents"), shingle_words=4, min_percent=85
    )


def token_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode each text, returning its token ids, token count and digests of the ids and decoded text."""
    return bpe.round_trip(docs, bpe.BpeTokenizer.from_file(TOKENIZER_FILE)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    return token_digests(read_table(spark, data_dir, "documents")).drop("token_ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing all 50-byte substrings that occur in an earlier document."""
    deduped = substring_dedup.cut_repeats(
        read_table(spark, data_dir, "documents"), min_length=50
    )
    return deduped.select(
        *("doc_id", "n_bytes"),
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document that contains 80 characters of a benchmark item with an edit rate of at most 10%.

    Shorter items are matched in full. Items under 30 characters must match exactly and on word boundaries.
    """
    leaks = decontamination.find_leaks(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    n_items = size("leaks").cast("long")
    return leaks.select(
        "doc_id", (n_items > 0).alias("contaminated"), n_items.alias("n_items"), "leaks"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document declares."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def train_toxicity_tagger(docs: DataFrame, data_dir: str) -> toxicity.SpanTagger:
    """Train a toxicity span tagger on the labels of 80% of the documents."""
    return toxicity.train_from_document_labels(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out(5))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and return its toxic spans."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(docs, train_toxicity_tagger(docs, data_dir))
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its matching site ``rule``, falling back to a URL ``pattern``."""
    sites = create_local_df(
        spark, SITE_RULES, StructType.fromDDL("action string, host string, path string")
    )
    pattern_rows = [("block", text) for text in BLOCKED_PATTERNS] + [
        ("allow", text) for text in ALLOWED_PATTERNS
    ]
    patterns = create_local_df(
        spark, pattern_rows, StructType.fromDDL("action string, pattern string")
    )
    rules = urls.compile_site_rules(sites).union(urls.compile_pattern_rules(patterns))
    site, pattern = (
        when(col("kind") == kind, col("rule")) for kind in ("site", "pattern")
    )
    classified = urls.classify_urls(read_table(spark, data_dir, "pages"), rules)
    return classified.select(
        "page_id",
        "host",
        "path",
        site.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )
