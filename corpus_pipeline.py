"""Five-stage pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove near duplicates, drop benchmark-contaminated documents,
redact secrets and pack sequences. The data directory contains the `documents`, `labels` and
`benchmark` Parquet tables. Each stage takes the session, the input documents and that directory.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from feverline.llm import decontamination, secret_scan, simhash
from feverline.llm.documents import text_or_empty
from feverline.llm.packing import pack_sequences
from feverline.llm.queries import read_table, save_result, toxicity_model
from feverline.llm.tokenizing import token_count
from feverline.session import get_session
from feverline.sources.scratch import materialise_to_parquet

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a classifier trained on the labelled documents in `sf_dir`.

    Classification uses only the text (null is treated as empty), so duplicates get the same result.
    """
    _limit_arrow_batch_size(spark)
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id in each near-duplicate cluster.

    Exact duplicates form a cluster, as do all texts that are null or contain no words.
    """
    _limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item. Null and empty texts are kept."""
    _limit_arrow_batch_size(spark)
    overlaps = decontamination.find_overlaps(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, overlaps)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, preserving all rows and all other text."""
    _limit_arrow_batch_size(spark)
    return secret_scan.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens plus an EOS token into sequences, returning one row per segment.

    A null or empty text yields only the EOS token. Near duplicates are removed upstream, so the
    only clusters to separate are texts that became identical after redaction.
    """
    _limit_arrow_batch_size(spark)
    token_counts = docs.select(
        "doc_id",
        "source",
        (token_count() + 1).alias("n_tokens"),
        xxhash64(text_or_empty()).alias("cluster"),
    )
    return pack_sequences(token_counts)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at `BATCH_BYTES` unless a limit is already configured.

    Each task holds several off-heap copies of a batch, and its Python worker outlives the stage.
    """
    if ARROW_BATCH_BYTES_KEY not in spark.conf.getAll:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each stage's output to Parquet.

    Every stage returns empty output for empty input, and all but the last preserve extra columns.
    """
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise_to_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="data folder of Parquet tables")
    parser.add_argument(
        "--output", required=True, help="folder for the table of packed pieces"
    )
    options = parser.parse_args()
    save_result(get_session(), run, options.data, options.output)
