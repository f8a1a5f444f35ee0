"""Queries that run the operators with production settings on the tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.llm.batches import text_bytes
from lodgemart.llm.frames import read_documents, read_table
from lodgemart.llm.language import identify_language, train_language_model
from lodgemart.llm.mixing import mix_sources
from lodgemart.llm.quality import score_quality, train_quality
from lodgemart.llm.repeats import remove_repeats
from lodgemart.llm.search import top_inner_products
from lodgemart.llm.secret_scan import PATTERN_KINDS, find_secrets
from lodgemart.llm.simhash import simhash_groups
from lodgemart.llm.tokenization import Tokenizer
from lodgemart.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from lodgemart.llm.training import in_fold

# Source weights cycle through 5, 2, 1. The budget is 1.5x the corpus, with at most two passes each.
MIX_CONFIG = {"weights": (5, 2, 1), "budget": 1.5, "max_passes": 2}
# Texts scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.3


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is removed by deduplicating spans of 100 bytes or more."""
    n_bytes = F.length(text_bytes()).cast("long")
    return remove_repeats(
        read_documents(spark, folder).select("doc_id", "text"), 100
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five embeddings by inner product for each id divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return top_inner_products(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5, scale=256
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity and flag the 25% holdout set."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return score_toxicity(docs, fit_toxicity_model(docs, folder)).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("hits").alias("n_hits"),
    )


def fit_toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` and the folder's labels, excluding the holdout labels."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return train_toxicity(docs, labels.filter(~_is_toxicity_holdout()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language and flag the 20% holdout set."""
    docs = read_documents(spark, folder)
    held_out = in_fold(0, 5)
    predictions = identify_language(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets, with counts and a digest of the pattern-based matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return find_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_tokens(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Tokenize every document and report whether its token ids round-trip to the original text."""
    encoded = Tokenizer(model).encode(read_documents(spark, folder), verify=True)
    n_tokens = F.array_size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "token_ids", n_tokens, "round_trip")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHashes of three-word shingles are within Hamming distance 3."""
    return simhash_groups(read_documents(spark, folder), shingle=3, radius=3).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repeat counts and its quality filter result."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    scored = score_quality(
        docs, train_quality(docs, read_table(spark, folder, "labels"))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_score"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words the training mix takes from each document."""
    docs = read_documents(spark, folder).select("doc_id", "source", "text")
    return mix_sources(docs, **MIX_CONFIG).usage()


def _is_toxicity_holdout() -> Column:
    return in_fold(2, 4)
