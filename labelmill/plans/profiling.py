"""Queries that profile the examples, before and after cleaning."""

from pyspark.sql import DataFrame, SparkSession

from labelmill.names import LABEL, SPLIT, TRAIN
from labelmill.operators import cleaning_audit, lengths, profiling, spelling
from labelmill.operators.filters import filter_splits, filter_labelled, training_rows
from labelmill.plans.side_tables import load_default_cleaner, stored_masks
from labelmill.sources.tables import read_table, read_texts


def _lengths_by_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lengths.length_counts(read_table(spark, sf_dir, "examples"))


def missing_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing values in each split, by column and in total."""
    counts = profiling.missing_counts(read_table(spark, sf_dir, "examples"))
    return counts.drop("missing_example_id").withColumnRenamed(
        "missing_source_id", "missing_source"
    )


def distinct_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct emotion labels in ascending order."""
    return profiling.distinct_labels(read_table(spark, sf_dir, "examples"))


def class_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count examples per split and emotion."""
    return profiling.class_counts(read_table(spark, sf_dir, "examples"))


def class_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure class imbalance and compare class proportions across splits."""
    return profiling.class_balance(read_table(spark, sf_dir, "examples"))


def length_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean and exact quartiles of text length per split."""
    return lengths.length_stats(_lengths_by_split(spark, sf_dir))


def length_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each split's text length dispersion, skewness and shift from the training split."""
    return lengths.length_spread(_lengths_by_split(spark, sf_dir))


def length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a text length histogram with 30 equal-width bins over each split's own range."""
    histogram = lengths.length_histogram(_lengths_by_split(spark, sf_dir))
    return histogram.withColumnRenamed("n", "n_rows")


def length_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each split's text length density at 200 points, including values scaled to the histogram."""
    return lengths.length_density(_lengths_by_split(spark, sf_dir))


def approx_length_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute text length quartiles and tail quantiles per split and emotion, to within one rank."""
    group_cols = (SPLIT, LABEL)
    counts = lengths.length_counts(
        filter_labelled(read_table(spark, sf_dir, "examples")), group_cols
    )
    return lengths.nearest_rank_quantiles(counts, group_cols).withColumnRenamed(
        "length", "approx_len"
    )


def text_defect_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count blanks, missing capitals and punctuation, spacing errors and malformed contractions by split."""
    return profiling.text_defects(read_texts(spark, sf_dir, "examples"))


def source_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile emotions and text lengths per source."""
    counts = lengths.length_counts(
        read_table(spark, sf_dir, "examples"), ["source_id", LABEL]
    )
    source_stats = profiling.group_profile(counts, by=["source_id"])
    return source_stats.drop("missing_cells", "smallest_class").withColumnRenamed(
        "largest_class", "top_emotion"
    )


def profanity_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare profanity rates across emotions in the training split to check whether profanity is predictive."""
    train_examples = training_rows(read_texts(spark, sf_dir, "examples"))
    return profiling.profanity_by_class(train_examples, stored_masks(spark, sf_dir))


def split_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the text length and class distributions of the held-out splits with the training split."""
    return profiling.split_similarity(read_table(spark, sf_dir, "examples"))


def cleaned_class_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile example counts and text lengths per split and emotion after cleaning."""
    examples = read_texts(spark, sf_dir, "examples")
    return cleaning_audit.cleaned_class_profile(
        examples, load_default_cleaner(spark, sf_dir)
    )


def cleaning_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare class sizes and text lengths before and after cleaning to check for distribution shift."""
    examples = read_texts(spark, sf_dir, "examples")
    return cleaning_audit.cleaning_impact(examples, load_default_cleaner(spark, sf_dir))


def cleaned_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute histograms of cleaned and raw text lengths using the same 30 bins per split."""
    examples = read_texts(spark, sf_dir, "examples")
    return cleaning_audit.cleaned_length_histogram(
        examples, load_default_cleaner(spark, sf_dir)
    )


def cleaning_step_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows that each of the seven cleaning steps changes or drops, per split."""
    examples = read_texts(spark, sf_dir, "examples")
    return cleaning_audit.step_changes(examples, load_default_cleaner(spark, sf_dir))


def repair_rule_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count matches for each default repair rule to identify which rules the corpus needs."""
    return cleaning_audit.repair_rule_hits(read_texts(spark, sf_dir, "examples"))


def length_bound_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute training example retention per emotion for twenty candidate pairs of length bounds."""
    train_examples = training_rows(read_texts(spark, sf_dir, "examples"))
    return cleaning_audit.length_bound_sweep(
        train_examples, load_default_cleaner(spark, sf_dir)
    )


def sparsity_by_step(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much each cleaning step reduces the number of distinct training words."""
    train_examples = filter_splits(read_texts(spark, sf_dir, "examples"), TRAIN)
    return cleaning_audit.sparsity_by_step(
        train_examples, load_default_cleaner(spark, sf_dir)
    )


def missed_contractions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the contractions that the default repairs leave without an apostrophe."""
    return spelling.missed_contractions(
        read_texts(spark, sf_dir, "examples"),
        read_table(spark, sf_dir, "contraction_forms"),
        load_default_cleaner(spark, sf_dir),
    )


def suggest_typo_fixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest typo lexicon entries: rare training words at edit distance 1 from frequent words."""
    return spelling.suggest_typo_fixes(
        filter_splits(read_texts(spark, sf_dir, "examples"), TRAIN)
    )
