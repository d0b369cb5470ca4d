"""Queries that run the corpus operators with default parameters on the tables in a data folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from feverline.llm import decontamination, simhash, token_counts, token_store
from feverline.llm.documents import document_id
from feverline.llm.language_model import train_language_model
from feverline.llm.packing import pack_sequences
from feverline.llm.quality import evaluate_quality
from feverline.llm.repeats import remove_repeats
from feverline.llm.secret_scan import PLAIN_KINDS, scan_secrets
from feverline.llm.tokenizing import token_count
from feverline.llm.toxicity import ToxicityModel, train_toxicity
from feverline.sources.files import first_data_file, require_no_input_overwrite
from feverline.sources.scratch import create_temp_dir
from feverline.sources.tables import write_parquet

TABLES = ("documents", "labels", "benchmark")


def read_table(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """Read one of `TABLES` from a data folder. The table must exist."""
    path = f"{folder}/{table}.parquet"
    first_data_file(spark, path)
    return spark.read.parquet(path)


def save_result(
    spark: SparkSession,
    query: Callable[[SparkSession, str], DataFrame],
    folder: str,
    output_path: str,
) -> None:
    """Run a query on a data folder and write the result as Parquet, overwriting previous output."""
    require_no_input_overwrite(
        spark, output_path, *[f"{folder}/{table}.parquet" for table in TABLES]
    )
    write_parquet(query(spark, folder), output_path)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row is in the given fold, based on the CRC32 of its id. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity classifier on the folder's labels, holding out one of five folds."""
    train_labels = read_table(spark, folder, "labels").filter(~in_fold(0, 5))
    return train_toxicity(read_table(spark, folder), train_labels)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds."""
    documents = read_table(spark, folder)
    is_held_out = in_fold(2, 7)
    model = train_language_model(documents.filter(~is_held_out))
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.total_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the toxicity probability of each document."""
    scored = toxicity_model(spark, folder).score(read_table(spark, folder))
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each document as kept or rejected using quality cutoffs calibrated per language."""
    results = evaluate_quality(
        read_table(spark, folder), read_table(spark, folder, "labels")
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return results.select(
        "doc_id", *metric_cols, "base_failed", "kept", "stratum", failed_rules
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of those in `PLAIN_KINDS`."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return scan_secrets(read_table(spark, folder)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PLAIN_KINDS
        ],
        sha2(format_spans(filter_spans(*PLAIN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to a token store, then fetch each document by key and checksum its token ids."""
    store_path = create_temp_dir(spark, "tokens")
    token_store.write_token_store(read_table(spark, folder), store_path)
    fetched = token_store.fetch_documents(
        token_store.read_stored_keys(spark, store_path), store_path
    )
    return fetched.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether and where each document overlaps a benchmark item."""
    documents = read_table(spark, folder)
    overlaps = decontamination.find_overlaps(
        documents, read_table(spark, folder, "benchmark")
    )
    return decontamination.contamination_report(documents, overlaps)


def sentence_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document and per sentence."""
    return token_counts.attribute_tokens(
        read_table(spark, folder), token_counts.sentences()
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and report the bytes removed per document."""
    return remove_repeats(read_table(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences with one EOS token each, separating sources and near duplicates."""
    doc_features = read_table(spark, folder).select(
        document_id(),
        "source",
        (token_count() + 1).alias("n_tokens"),
        simhash.fingerprint().alias("fingerprint"),
    )
    clustered = simhash.add_components(doc_features).withColumnRenamed(
        "component_id", "cluster"
    )
    return pack_sequences(clustered)


QUERIES = {
    query.__name__: query
    for query in (
        language_model_scores,
        toxicity_scores,
        quality_verdicts,
        secret_findings,
        stored_token_ids,
        simhash_groups,
        benchmark_contamination,
        sentence_token_counts,
        repeated_bytes,
        packed_sequences,
    )
}
