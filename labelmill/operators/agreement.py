"""Pairwise comparison of runs without a self-join on the predictions.

Examples with identical per-run results are grouped into one weighted pattern. For a batch of patterns,
the counts for all run pairs are then computed with a few indicator matrix products.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.names import KEY, LABEL
from labelmill.operators.evaluation import RUN
from labelmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_RUNS_PER_PRODUCT = 256

_COUNTS = ("n_common", "a_right", "b_right", "both_right", "same")


def model_agreement(predictions_df: DataFrame) -> DataFrame:
    """For each pair of runs, count shared examples by which run was correct and compute the agreement rate.

    ``predictions_df`` must have at most one prediction per run and example.
    """
    prediction = F.struct(
        RUN, "predicted", (F.col("predicted") == F.col(LABEL)).alias("right")
    )
    patterns_df = (
        predictions_df.groupBy(KEY)
        .agg(F.sort_array(F.collect_list(prediction)).alias("answers"))
        .where(F.size("answers") > 1)
        .groupBy("answers")
        .count()
    )
    schema = ", ".join(f"{name} long" for name in ("run_a", "run_b", *_COUNTS))
    n_common, a_right, b_right, both_right, n_agreed = map(F.sum, _COUNTS)
    return (
        patterns_df.mapInArrow(_count_agreement_batches, schema)
        .groupBy("run_a", "run_b")
        .agg(
            n_common.alias("n_common"),
            both_right.alias("both_right"),
            (a_right - both_right).alias("only_a_right"),
            (b_right - both_right).alias("only_b_right"),
            (n_common - a_right - b_right + both_right).alias("both_wrong"),
            (n_agreed / n_common).alias("agreement"),
        )
    )


def _count_agreement_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        _count_agreement_batch(part)
        for batch in batches
        if batch.num_rows
        for part in _split_sparse_batch(batch)
    )


def _split_sparse_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Recursively halve a batch that has many runs with little overlap, to keep its matrices small."""
    run_ids = batch["answers"].flatten().field(RUN)
    if len(run_ids.unique()) <= max(
        MAX_RUNS_PER_PRODUCT, 4 * len(run_ids) // batch.num_rows
    ):
        yield batch
    else:
        yield from _split_sparse_batch(batch[: batch.num_rows // 2])
        yield from _split_sparse_batch(batch[batch.num_rows // 2 :])


def _count_agreement_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    predictions = batch["answers"].flatten()
    pattern_idx = pc.list_parent_indices(batch["answers"]).to_numpy()
    run_ids, run_idx = np.unique(predictions.field(RUN).to_numpy(), return_inverse=True)
    label_ids = predictions.field("predicted").dictionary_encode().indices.to_numpy()
    weights = batch["count"].to_numpy()[:, None]

    def build_indicator(mask: np.ndarray | bool) -> np.ndarray:
        matrix = np.zeros((batch.num_rows, len(run_ids)))
        matrix[pattern_idx, run_idx] = mask
        return matrix

    def count_cooccurrences(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.T @ (right * weights)).astype(np.int64)

    scored = build_indicator(True)
    correct = build_indicator(predictions.field("right").to_numpy(zero_copy_only=False))
    label_indicators = (
        build_indicator(label_ids == label_id) for label_id in np.unique(label_ids)
    )
    counts = (
        count_cooccurrences(scored, scored),
        count_cooccurrences(correct, scored),
        count_cooccurrences(scored, correct),
        count_cooccurrences(correct, correct),
        sum(
            count_cooccurrences(indicator, indicator) for indicator in label_indicators
        ),
    )
    a, b = np.nonzero(np.triu(counts[0], k=1))
    columns = [run_ids[a], run_ids[b], *(matrix[a, b] for matrix in counts)]
    return pa.record_batch(columns, names=["run_a", "run_b", *_COUNTS])
