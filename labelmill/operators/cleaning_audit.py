"""Audit reports on how cleaning affects a corpus. Each report reads and cleans every text exactly once."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelmill.functions.characters import NON_SPACE
from labelmill.functions.contractions import CONTRACTION_MISSPELLINGS, repairs_needed
from labelmill.functions.expressions import evaluate_once, explode_records, sum_or_zero
from labelmill.functions.text import text_length
from labelmill.names import LABEL, SPLIT, TEXT
from labelmill.operators import lengths
from labelmill.operators.cleaning import OK, REJECTION_STATUSES, TEXT_STEPS, Cleaner

N_STAGES = len(TEXT_STEPS) + 1


def cleaned_class_profile(df: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Compute row counts and length statistics per split and class after cleaning."""
    group_cols = (SPLIT, LABEL)
    counts_df = lengths.length_counts(cleaner.clean(df), group_cols)
    return lengths.length_stats(counts_df, group_cols).withColumnRenamed(
        "n_texts", "n_rows"
    )


def cleaning_impact(df: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Compare class sizes, shares and mean lengths before and after cleaning."""
    status = F.col("status")
    class_stats_df = (
        cleaner.validate(df)
        .groupBy(SPLIT, LABEL)
        .agg(
            F.count("*").alias("n_before"),
            *[
                F.count_if(status == reason).alias(f"n_{reason}")
                for reason in REJECTION_STATUSES
            ],
            F.count_if(status == OK).alias("n_after"),
            F.avg(F.length(TEXT)).alias("mean_len_before"),
            F.avg(F.when(status == OK, F.col("clean_length"))).alias("mean_len_after"),
        )
    )
    *key_and_count_cols, mean_before_col, mean_after_col = class_stats_df.columns
    split_window = Window.partitionBy(SPLIT)
    share_cols = [
        F.try_divide(f"n_{phase}", F.sum(f"n_{phase}").over(split_window)).alias(
            f"share_{phase}"
        )
        for phase in ("before", "after")
    ]
    return class_stats_df.select(
        *key_and_count_cols, *share_cols, mean_before_col, mean_after_col
    )


def cleaned_length_histogram(
    df: DataFrame, cleaner: Cleaner, bins: int = lengths.BINS
) -> DataFrame:
    """Count cleaned (``n_clean``) and raw (``n_raw``) lengths in bins derived from the cleaned lengths."""
    observations = explode_records(
        [
            {
                "length": F.col("clean_length"),
                "clean": F.col("status") == OK,
                "raw": False,
            },
            {"length": text_length(F.col(TEXT)), "clean": False, "raw": True},
        ]
    )
    counts_df = (
        cleaner.validate(df)
        .select(SPLIT, observations)
        .groupBy(SPLIT, "length")
        .agg(F.count_if("clean").alias("n_clean"), F.count_if("raw").alias("n_raw"))
    )
    return lengths.length_histogram(
        counts_df, bins=bins, count_cols=("n_clean", "n_raw")
    )


def step_changes(df: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Count, per split, the rows that each normalization step changes and each filter drops."""
    stages = F.col("stages")
    final_text = stages[N_STAGES - 1]
    all_rows = F.lit(True)
    is_non_empty = final_text != ""
    is_valid = cleaner.accepts(final_text)
    # Step name -> (input row predicate, affected row predicate, output text).
    steps = {
        name: (all_rows, stages[step_no] != stages[step_no - 1], stages[step_no])
        for step_no, name in enumerate(TEXT_STEPS, start=1)
    }
    steps["drop_blank"] = (all_rows, ~is_non_empty, final_text)
    steps["filter_length"] = (
        is_non_empty,
        is_non_empty & ~is_valid,
        F.when(is_valid, final_text),
    )
    report = explode_records(
        {
            "step_no": step_no,
            "step_name": name,
            "n_in": F.count_if(is_input),
            "n_affected": F.count_if(is_affected),
            "chars_out": sum_or_zero(F.length(output_text)),
        }
        for step_no, (name, (is_input, is_affected, output_text)) in enumerate(
            steps.items(), start=1
        )
    )
    return cleaner.trace(df).groupBy(SPLIT).agg(report)


def repair_rule_hits(df: DataFrame, text_col: str = TEXT) -> DataFrame:
    """Count the matches and the matching rows for each default repair rule."""
    repairs = F.col("repairs")
    report = explode_records(
        {
            "rule_no": rule_no,
            "replacement": replacement,
            "n_matches": sum_or_zero(
                F.size(repairs) - F.size(F.array_remove(repairs, replacement))
            ),
            "n_rows": F.count_if(F.array_contains(repairs, replacement)),
        }
        for rule_no, replacement in enumerate(CONTRACTION_MISSPELLINGS, start=1)
    )
    repairs_df = df.select(
        evaluate_once(repairs_needed(F.col(text_col))).alias("repairs")
    )
    return repairs_df.where(F.size(repairs) > 0).agg(report)


def length_bound_sweep(
    df: DataFrame,
    cleaner: Cleaner,
    min_lens: Sequence[int] = (3, 10, 15, 20, 30),
    max_lens: Sequence[int] = (150, 200, 300, 500),
) -> DataFrame:
    """Compute the per-class retention rate for each candidate pair of length bounds."""
    report = explode_records(
        {
            "min_len": min_len,
            "max_len": max_len,
            "n_rows": F.sum("n"),
            "n_kept": sum_or_zero(
                F.when(F.col("length").between(max(min_len, 1), max_len), F.col("n"))
            ),
        }
        for min_len, max_len in product(min_lens, max_lens)
    )
    counts_df = lengths.length_counts(cleaner.normalize(df), [LABEL])
    kept_share = F.col("n_kept") / F.col("n_rows")
    return counts_df.groupBy(LABEL).agg(report).withColumn("kept_share", kept_share)


def sparsity_by_step(df: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Count total, distinct and singleton words before cleaning and after each normalization step.

    Most steps leave most texts unchanged, so each distinct version of a text is tokenized only once
    and its words are counted for every stage that has that version.
    """
    step_nos = range(N_STAGES)
    stage_cols = [f"stage_{step_no}" for step_no in step_nos]
    versions_df = (
        cleaner.trace(df)
        .select("stages", F.explode(F.array_distinct("stages")).alias("version"))
        .select(
            "version",
            *[
                _stage_matches_version(step_no).alias(stage_cols[step_no])
                for step_no in step_nos
            ],
        )
    )
    words = F.regexp_extract_all("version", F.lit(f"{NON_SPACE}+"), 0)
    counts_df = (
        versions_df.select(F.explode(words).alias("word"), *stage_cols)
        .groupBy("word")
        .agg(*[F.count_if(stage_col).alias(stage_col) for stage_col in stage_cols])
    )
    return counts_df.agg(
        explode_records(
            {
                "step_no": step_no,
                "n_words": sum_or_zero(stage_col),
                "n_distinct": F.count_if(F.col(stage_col) > 0),
                "n_single": F.count_if(F.col(stage_col) == 1),
            }
            for step_no, stage_col in enumerate(stage_cols)
        )
    )


def _stage_matches_version(stage: int) -> Column:
    return F.col("stages")[stage] == F.col("version")
