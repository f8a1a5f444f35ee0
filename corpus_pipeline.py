"""Turn a table of raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the document columns. Null and empty texts pass through the
first three stages, where they are treated as duplicates of each other, and are dropped during
mixing. See each operator for other edge cases. Empty input produces empty output.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.llm.frames import read_documents
from lodgemart.llm.mixing import mix_sources
from lodgemart.llm.queries import MIX_CONFIG, TOXICITY_THRESHOLD, fit_toxicity_model
from lodgemart.llm.secret_scan import mask_secrets
from lodgemart.llm.simhash import drop_near_duplicates
from lodgemart.llm.tokenization import Tokenizer
from lodgemart.llm.toxicity import drop_toxic
from lodgemart.session import build_session
from lodgemart.sinks.scratch import materialize, materialized


def without_abuse(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, fit_toxicity_model(docs, sf_dir), TOXICITY_THRESHOLD)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=3, radius=3)


def with_secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in all documents and recompute ``n_chars``."""
    return (
        mask_secrets(docs)
        .withColumn("n_chars", F.length("text"))
        .to(docs.schema.toNullable())
    )


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source, at most twice each. Rows within each file are in mix order."""
    return mix_sources(docs, **MIX_CONFIG).documents()


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and the token count, ``n_tokens``."""
    encoded = Tokenizer().encode(docs).drop("text")
    return encoded.withColumn("n_tokens", F.array_size("token_ids").cast("long"))


STAGES = [
    ("toxicity", without_abuse),
    ("near_duplicates", without_near_duplicates),
    ("secrets", with_secrets_masked),
    ("mixing", mixed_by_source),
    ("tokenization", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is materialized as temporary Parquet and deleted once the next completes.
    """
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_documents(spark, sf_dir)
    with ExitStack() as stack:
        for stage in upstream_stages:
            with stack.pop_all():
                docs = stack.enter_context(materialized(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--source", required=True, help="folder of documents and labels"
    )
    parser.add_argument(
        "--target", required=True, help="new folder for the tokenised mix"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.source).write.parquet(args.target)


if __name__ == "__main__":
    main()
