"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py --input DATA_DIR --output OUT_DIR

Each stage consumes the full output of the previous one. Its result is written to the shared checkpoint directory and
read back, so losing an executor never recomputes an earlier stage. All stages except the last return documents.

Null and empty texts fail the quality rules. Duplicate rows and texts are deduplicated by keeping the smallest id, with
null ids sorted last. A null source is treated like any other source. Long texts are not truncated. Extra columns may
have any name and pass through to the last stage unchanged. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from keyfold.cli import run_query_cli
from keyfold.llm.exact_dedup import drop_exact_duplicates
from keyfold.llm.jaccard import drop_near_duplicates
from keyfold.llm.mixing import mix_documents
from keyfold.llm.packing import pack_documents
from keyfold.llm.quality import clean_documents
from keyfold.llm.queries import CONTEXT_TOKENS, SOURCE_WEIGHT_CYCLE
from keyfold.llm.tables import load
from keyfold.llm.weights import round_robin_weights
from keyfold.plans.staging import Staging


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop documents that are short, repetitive or have too little content left."""
    return _refresh_n_chars(clean_documents(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical after collapsing whitespace."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of texts linked by a Jaccard similarity of at least 0.8 on 5-word shingles."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights at the same total size, repeating a document up to three times."""
    return _refresh_n_chars(
        mix_documents(docs, round_robin_weights(SOURCE_WEIGHT_CYCLE))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack sequences that each follow the source mixture, returning their segments with token ids and their CRC32."""
    return pack_documents(docs, sequence_length=CONTEXT_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate, mix and pack the documents in a directory of corpus tables."""
    staging = Staging(spark, "pipeline")
    docs = load(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = staging.stage(stage(spark, docs, sf_dir))
        staging.release(*previous_outputs)
        previous_outputs = [docs]
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, after a stage that shortens texts."""
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    run_query_cli(run)
