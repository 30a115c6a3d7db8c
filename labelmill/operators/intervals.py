"""Paired bootstrap confidence intervals for metric gaps between runs (Efron, 1979; Koehn, 2004).

Accuracy and macro-F1 of two runs depend only on the contingency table of their common examples by true
class and each run's prediction. Resampling the examples is therefore equivalent to one multinomial draw
over the table's cells. The scoring log is aggregated to cell counts once, so the cost of a resample is
independent of the number of examples.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.functions.draws import SEED
from labelmill.names import KEY, LABEL
from labelmill.operators.evaluation import RUN
from labelmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Gives a standard error of about 0.25 percentage points on the quantile level of each 95% interval bound.
N_RESAMPLES = 4_000

_RUN_PAIR_COLS = ("run_a", "run_b")
_CELL_COLS = (LABEL, "predicted_a", "predicted_b")
_METRICS = ("accuracy", "macro_f1")
_RESULT_COLS = [
    f"{metric}_{suffix}"
    for metric in _METRICS
    for suffix in ("a", "b", "gap_low", "gap_high")
]
_COUNTS_PER_DRAW = 1 << 20


def bootstrap_gap_intervals(
    predictions: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = N_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute accuracy, macro-F1 and gap confidence intervals on each run pair's common examples.

    A gap is the metric of ``run_a`` minus that of ``run_b``; an interval that excludes 0 is evidence of
    a real difference. ``predictions`` must include true labels and have at most one row per run and
    example. Pairs with no common examples are omitted. The result does not depend on row order or
    partitioning.
    """
    if not 0 < confidence < 1 or n_resamples < 1:
        raise ValueError(
            "Expected a confidence between 0 and 1, and at least one resample"
        )
    quantile_levels = [(1 - confidence) / 2, (1 + confidence) / 2]

    def compare_run_pair(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([(name, "ascending") for name in _CELL_COLS])
        counts = cells["n_rows"].to_numpy()
        labels = pa.concat_arrays([cells[name].combine_chunks() for name in _CELL_COLS])
        y_true, *y_preds = (
            labels.dictionary_encode().indices.to_numpy().reshape(len(_CELL_COLS), -1)
        )
        observed = [
            _compute_metrics(counts[None], y_true, y_pred)[0] for y_pred in y_preds
        ]
        gaps = _bootstrap_gaps(counts, y_true, *y_preds, n_resamples, seed)
        bounds = np.quantile(gaps, quantile_levels, axis=0, method="inverted_cdf")
        results = np.column_stack([*observed, *bounds]).reshape(-1, 1)
        run_pair = {name: cells[name][:1] for name in _RUN_PAIR_COLS}
        return pa.table(
            {**run_pair, "n_common": [counts.sum()], **dict(zip(_RESULT_COLS, results))}
        )

    schema = ", ".join(
        [
            "run_a long, run_b long, n_common long",
            *(f"{name} double" for name in _RESULT_COLS),
        ]
    )
    return (
        paired_counts(predictions)
        .groupBy(*_RUN_PAIR_COLS)
        .applyInArrow(compare_run_pair, schema)
    )


def paired_counts(predictions: DataFrame) -> DataFrame:
    """Count each run pair's common examples by true class and both predictions.

    Examples with the same label and per-run predictions are aggregated before runs are paired. Each
    pair has at most one row per combination of true class and the two predicted classes.
    """
    remaining_predictions = F.slice("answers", F.col("position") + 2, F.size("answers"))
    return (
        predictions.groupBy(KEY, LABEL)
        .agg(F.sort_array(F.collect_list(F.struct(RUN, "predicted"))).alias("answers"))
        .where(F.size("answers") > 1)
        .groupBy(LABEL, "answers")
        .count()
        .select("*", F.posexplode("answers").alias("position", "a"))
        .select(LABEL, "count", "a", F.explode(remaining_predictions).alias("b"))
        .withColumns({f"run_{side}": F.col(side)[RUN].cast("long") for side in "ab"})
        .withColumns({f"predicted_{side}": F.col(side)["predicted"] for side in "ab"})
        .groupBy(*_RUN_PAIR_COLS, *_CELL_COLS)
        .agg(F.sum("count").alias("n_rows"))
    )


def _bootstrap_gaps(
    counts: np.ndarray,
    y_true: np.ndarray,
    y_pred_a: np.ndarray,
    y_pred_b: np.ndarray,
    n_resamples: int,
    seed: int,
) -> np.ndarray:
    """Return one row of metric gaps per resample, sampling in batches when there are many cells."""
    rng = np.random.default_rng(seed)
    batch_size = max(_COUNTS_PER_DRAW // len(counts), 1)
    gaps = []
    for start in range(0, n_resamples, batch_size):
        resamples = rng.multinomial(
            counts.sum(), counts / counts.sum(), min(batch_size, n_resamples - start)
        )
        gaps.append(
            _compute_metrics(resamples, y_true, y_pred_a)
            - _compute_metrics(resamples, y_true, y_pred_b)
        )
    return np.concatenate(gaps)


def _compute_metrics(
    counts: np.ndarray, y_true: np.ndarray, y_pred: np.ndarray
) -> np.ndarray:
    """Compute accuracy and macro-F1 per row of cell counts, excluding classes absent from that row."""
    n_rows = len(counts)
    n_classes = max(y_true.max(), y_pred.max()) + 1

    def sum_by_class(class_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        indices = np.arange(n_rows)[:, None] * n_classes + class_ids
        return np.bincount(
            indices.ravel(), weights.ravel(), n_rows * n_classes
        ).reshape(n_rows, n_classes)

    n_correct = sum_by_class(y_true, counts * (y_true == y_pred))
    denominator = sum_by_class(y_true, counts) + sum_by_class(y_pred, counts)
    macro_f1 = (2 * n_correct / np.maximum(denominator, 1)).sum(
        axis=1
    ) / np.count_nonzero(denominator, axis=1)
    return np.column_stack([n_correct.sum(axis=1) / counts.sum(axis=1), macro_f1])
