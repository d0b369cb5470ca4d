"""Document quality filters with cutoffs calibrated to bound the false rejection rate.

Implements Learn then Test (Angelopoulos et al., 2021). For each stratum, rule and cutoff, the null
hypothesis is that the false rejection rate exceeds the limit. A cutoff is eligible only if an exact
binomial test on labelled documents rejects that hypothesis. The rules are fixed in advance, so all
labels serve as holdout data. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    create_map,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    least,
    length,
    lit,
    map_from_entries,
    reflect,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from feverline.llm.documents import binary_labels, document_id, text_or_empty
from feverline.primitives.joins import lookup_join, with_aggregates
from feverline.sources.scratch import materialise_to_parquet

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Each rule caps a (numerator, denominator) ratio of metrics. Cutoffs are multiples of 1 / STEPS.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
STEPS = 1000


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    label_col: str = "quality",
    max_false_rejection: float = 0.1,
    error_probability: float = 0.1,
) -> DataFrame:
    """Run `measure_quality`, `calibrate_cutoffs` and `apply_cutoffs` with one scan of the texts.

    All rows are evaluated, including those with duplicate or null ids. Empty input gives empty output.
    """
    metrics = materialise_to_parquet(measure_quality(documents, stratum_col))
    cutoffs = calibrate_cutoffs(
        metrics, labels, label_col, max_false_rejection, error_probability
    )
    return apply_cutoffs(metrics, materialise_to_parquet(cutoffs))


def measure_quality(documents: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Compute quality metrics for each row. Null text is treated as empty, with all counts 0.

    `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts words covered by n-grams of length `WINDOW_WORDS` that occur at least twice.
    `base_failed` flags texts that are too short or too repetitive regardless of the cutoffs.
    """
    text = text_or_empty()
    tokenized = documents.select(
        document_id(),
        col(stratum_col).cast("string").alias("stratum"),
        regexp_extract_all(text, lit(WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        regexp_count(text, lit(SYMBOL)).alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).alias("n_capitals"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": col("n_repeat_words"),
        "n_capitals": col("n_capitals"),
        "n_lines": size("lines"),
    }
    metrics = _with_repeat_words(tokenized).select(
        "doc_id",
        "stratum",
        *[count.cast("bigint").alias(name) for name, count in counts.items()],
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_false_rejection: float = 0.1,
    error_probability: float = 0.1,
) -> DataFrame:
    """Select a `cutoff` per `stratum` and `rule`; a label of 1 marks a good document.

    With probability at least 1 - `error_probability`, the combined rules reject at most
    `max_false_rejection` of the good documents that pass the base checks, in every stratum. That
    rate is split evenly across rules. A Bonferroni correction is applied across strata and rules;
    each rule's cutoffs are nested, so they form a fixed-sequence test and need no further correction.

    Among eligible cutoffs, the one with the fewest misclassified documents is selected, taking the
    middle one on ties. A rule is omitted if it has no net gain or too few labels to establish the
    bound. Null is a separate stratum. Documents are deduplicated by id, and excluded if their id or
    label is null or their labels conflict.
    """
    rejections = _rejections_by_cutoff(metrics, binary_labels(labels, label_col))
    max_rate_per_rule = max_false_rejection / len(RULES)
    candidates = rejections.withColumns(
        {
            "p_value": binomial_cdf(
                col("good_rejected"), col("good"), max_rate_per_rule
            ),
            "gain": col("bad_rejected") - col("good_rejected"),
        }
    )
    rule_window = Window.partitionBy("stratum", "rule")
    row_number = F.row_number().over(rule_window.orderBy("step"))
    return (
        candidates.filter(
            col("p_value") <= error_probability / (len(RULES) * col("strata"))
        )
        .withColumn("best", F.max("gain").over(rule_window))
        .filter("gain = best AND gain > 0")
        .withColumn(
            "is_middle", row_number == floor(F.count("*").over(rule_window) / 2) + 1
        )
        .filter("is_middle")
        .withColumn("cutoff", col("step") / STEPS)
        .select(
            "stratum",
            "rule",
            "cutoff",
            "good",
            "good_rejected",
            "bad_rejected",
            "p_value",
        )
    )


def apply_cutoffs(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add `failed_rules` (rules whose ratio exceeds the cutoff) and the `kept` flag."""
    entries = collect_list(struct("rule", F.round(col("cutoff") * STEPS)))
    stratum_cutoffs = cutoffs.groupBy("stratum").agg(
        map_from_entries(entries).alias("steps")
    )
    failures = [
        when(_min_passing_step(rule) > col("steps")[rule], rule) for rule in RULES
    ]
    return (
        lookup_join(metrics, stratum_cutoffs, ["stratum"])
        .withColumn("failed_rules", array_compact(array(*failures)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop("steps")
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial CDF using the regularised incomplete beta function."""
    shape_params = (trials - successes).cast("double"), (successes + 1).cast("double")
    beta_method = lit("org.apache.commons.math3.special.Beta"), lit("regularizedBeta")
    cdf = reflect(*beta_method, lit(1.0 - probability), *shape_params).cast("double")
    return when(successes < trials, cdf).otherwise(1.0)


def _min_passing_step(rule: str) -> Column:
    """Return the lowest cutoff, in steps, at which a document passes the rule."""
    numerator, denominator = RULES[rule]
    return ceil(STEPS * col(numerator) / greatest(denominator, lit(1)))


def _rejections_by_cutoff(metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Count good and bad documents rejected at each step. Only histograms are shuffled by stratum."""
    min_steps = create_map(
        *[expr for rule in RULES for expr in (lit(rule), _min_passing_step(rule))]
    )
    histograms = materialise_to_parquet(
        metrics.filter(~col("base_failed"))
        .groupBy("doc_id")
        .agg(F.min(struct(*metrics.columns)).alias("first"))
        .join(labels, "doc_id")
        .select("first.*", "label")
        .select("stratum", "label", explode(min_steps).alias("rule", "step"))
        .groupBy("stratum", "rule", "step")
        .agg(count_if("label").alias("good"), count_if(~col("label")).alias("bad"))
    )
    stratum_rules = histograms.select("stratum", "rule").distinct()
    grid = with_aggregates(stratum_rules, [], strata=F.count("*") / len(RULES))
    grid = grid.withColumn("step", explode(sequence(lit(0).cast("bigint"), lit(STEPS))))
    rule_window = Window.partitionBy("stratum", "rule")
    higher_steps_window = rule_window.orderBy(desc("step")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return lookup_join(grid, histograms, ["stratum", "rule", "step"]).select(
        *grid.columns,
        F.sum("good").over(rule_window).alias("good"),
        coalesce(F.sum("good").over(higher_steps_window), lit(0)).alias(
            "good_rejected"
        ),
        coalesce(F.sum("bad").over(higher_steps_window), lit(0)).alias("bad_rejected"),
    )


def _zip_with_offset(array_col: str, offset: int, combine) -> Column:
    """Combine each array element with the one `offset` positions later, where it exists.

    Slicing inside a lambda would copy the whole array for every element.
    """
    n_pairs = greatest(size(array_col) - offset, lit(0))
    return zip_with(
        F.slice(array_col, 1, n_pairs), F.slice(array_col, offset + 1, n_pairs), combine
    )


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`. N-grams are built by doubling and sorted only if there are duplicates."""
    df = df.withColumn("windows", col("words"))
    for exponent in range(WINDOW_WORDS.bit_length() - 1):
        ngrams = _zip_with_offset(
            "windows", 2**exponent, lambda a, b: concat_ws(" ", a, b)
        )
        df = df.withColumn("windows", ngrams)

    def get_duplicate_starts(a: Column, b: Column) -> Column:
        return when(a["words"] == b["words"], array(a["start"], b["start"]))

    indexed_ngrams = transform(
        "windows", lambda w, i: struct(w.alias("words"), i.alias("start"))
    )
    has_repeats = size(array_distinct("windows")) < size("windows")
    starts = flatten(array_compact(_zip_with_offset("sorted", 1, get_duplicate_starts)))
    increments = _zip_with_offset(
        "starts", 1, lambda a, b: least(b - a, lit(WINDOW_WORDS))
    )
    n_covered_words = aggregate(increments, lit(WINDOW_WORDS), lambda acc, x: acc + x)
    return (
        df.withColumn("sorted", when(has_repeats, sort_array(indexed_ngrams)))
        .withColumn("starts", sort_array(starts))
        .withColumn("n_repeat_words", coalesce(n_covered_words, lit(0)))
    )
