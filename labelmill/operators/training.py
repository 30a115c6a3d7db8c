"""Train linear classifiers, optionally fitting several in shared passes over the same features.

Each MLlib estimator caches and scans its own copy of the data, so memory and runtime grow with the
number of fits. Here a single Spark job aggregates the losses and gradients of all active fits.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.bounded import collect_bounded
from labelmill.limits import MAX_COEFFICIENTS
from labelmill.names import LABEL
from labelmill.operators.descent import (
    Evaluation,
    Search,
    minimise_lbfgs,
    minimise_batched,
    orthant_step,
    smooth_step,
)
from labelmill.operators.feature_blocks import Block, FeatureBlocks
from labelmill.operators.linear_model import LinearModel
from labelmill.operators.naive_bayes import build_naive_bayes_model
from labelmill.operators.vocabulary import Vocabulary
from labelmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# In validation, much better than 1 on a few thousand rows and comparable on large datasets.
LOGISTIC_PENALTY = 0.25

# Predictions converge long before the coefficients do, so the default iteration limits stop early.
LOGISTIC_ITERATIONS = 20
SVM_ITERATIONS = 12
MAX_CONVERGENCE_ITERATIONS = 2_000
TOLERANCE = 4e-4
SVM_TOLERANCE = 1e-6

# Returns a block's total loss from ``scores[column, row]`` and overwrites the scores in place with their gradients.
_Loss = Callable[[Block, np.ndarray], float]


@dataclass(frozen=True, eq=False)
class _Objective:
    """An L2-regularised mean loss, optimised over standardised features for much faster convergence.

    The penalty applies to the coefficients on the original feature scale.
    """

    loss: _Loss
    penalty: float
    total_weight: float
    means: np.ndarray
    scales: np.ndarray

    def weights(self, params: np.ndarray) -> np.ndarray:
        """Return ``weights[term, column]`` for the unscaled features, with the intercepts as the last row."""
        scaled = params.reshape(len(self.means) + 1, -1)
        coefficients = scaled[:-1] * self.scales[:, None]
        return np.vstack([coefficients, scaled[-1] - self.means @ coefficients])

    def evaluation(self, weights: np.ndarray, sums: np.ndarray) -> Evaluation:
        coef = weights[:-1]
        coef_grad = sums[:-2]
        intercept_grad = sums[-2]
        coef_grad = (
            coef_grad - np.outer(self.means, intercept_grad) + self.penalty * coef
        ) * self.scales[:, None]
        loss = sums[-1, 0] + self.penalty * (coef**2).sum() / 2
        return (
            loss / self.total_weight,
            np.append(coef_grad, intercept_grad) / self.total_weight,
        )


class TrainingSet:
    """Vectorised labelled rows, checkpointed to avoid recomputation across iterations or after executor loss.

    ``weight_cols`` lists alternative sample weight columns. With fewer than two classes or an empty
    vocabulary there is nothing to learn, and every fit returns a model based on the class priors.
    """

    def __init__(
        self,
        train: DataFrame,
        vocabulary: Vocabulary,
        weight_cols: Sequence[str] = (),
        label_col: str = LABEL,
    ):
        self._n_terms = len(vocabulary.terms)
        totals = train.groupBy(label_col).agg(
            F.count("*").alias("n_rows"),
            *[F.sum(name).alias(name) for name in weight_cols],
        )
        max_classes = MAX_COEFFICIENTS.of(train.sparkSession) // (self._n_terms + 1)
        self._totals = sorted(collect_bounded(totals, max_classes, "classes"))
        self.classes = [row[label_col] for row in self._totals]
        self.n_rows = sum(self.class_totals())
        self._blocks = None
        if self.classes and self._n_terms:
            self._blocks = FeatureBlocks(
                train, vocabulary, self.classes, self.n_rows, weight_cols, label_col
            )

    def class_totals(self, weight_col: str | None = None) -> list[float]:
        """Return the row count per class, or the sum of ``weight_col`` if given."""
        return [row[weight_col or "n_rows"] for row in self._totals]

    def naive_bayes(self) -> LinearModel:
        """Fit multinomial naive Bayes."""
        n_classes = len(self.classes)
        weights = (
            self._blocks.total(_class_sums, n_classes)
            if self._blocks
            else np.zeros((self._n_terms, n_classes))
        )
        return build_naive_bayes_model(
            self.classes, np.array(self.class_totals()), weights.T.copy()
        )

    def logistic_regression(
        self,
        penalty: float = LOGISTIC_PENALTY,
        weight_col: str | None = None,
        iterations: int = LOGISTIC_ITERATIONS,
    ) -> LinearModel:
        """Minimise the total log loss plus ``penalty`` times half the squared L2 norm of the coefficients."""
        return self.logistic_regressions([(penalty, weight_col)], iterations)[0]

    def logistic_regressions(
        self,
        configs: Sequence[tuple[float, str | None]],
        iterations: int = LOGISTIC_ITERATIONS,
    ) -> list[LinearModel]:
        """Fit a ``logistic_regression`` per ``(penalty, weight_col)`` pair, sharing passes over the data."""
        if self._is_trivial():
            return [self._priors(weight_col) for _, weight_col in configs]
        moments = self._moments(
            list(dict.fromkeys(weight_col for _, weight_col in configs))
        )
        objectives, solvers = [], []
        for penalty, weight_col in configs:
            log_priors = np.log1p(np.array(self.class_totals(weight_col), float))
            initial_params = np.append(
                np.zeros(self._n_terms * len(log_priors)),
                log_priors - log_priors.mean(),
            )
            objectives.append(
                _Objective(
                    partial(_log_loss, weight_col), penalty, *moments[weight_col]
                )
            )
            solvers.append(
                minimise_lbfgs(initial_params, smooth_step, iterations, TOLERANCE)
            )
        fits = self._minimise(objectives, solvers)
        return [
            LinearModel(self.classes, fit[:-1].T.copy(), fit[-1] - fit[-1].mean())
            for fit in fits
        ]

    def linear_svm(
        self, penalty: float = 1.0, iterations: int = SVM_ITERATIONS
    ) -> LinearModel:
        """Fit a one-vs-rest linear SVM per class, sharing passes over the data."""
        if self._is_trivial():
            return self._priors()
        moments = self._moments([None])[None]
        targets = range(len(self.classes))
        objectives = [
            _Objective(partial(_hinge_loss, target), penalty, *moments)
            for target in targets
        ]
        solvers = [
            minimise_lbfgs(
                np.zeros(self._n_terms + 1), orthant_step, iterations, SVM_TOLERANCE
            )
            for _ in targets
        ]
        weights = np.hstack(self._minimise(objectives, solvers))
        return LinearModel(self.classes, weights[:-1].T.copy(), weights[-1])

    def _moments(
        self, weight_cols: Sequence[str | None]
    ) -> dict[str | None, tuple[float, np.ndarray, np.ndarray]]:
        """Return the total weight, feature means and inverse standard deviations (0 if constant) per weight column."""
        moments = {}
        for weight_col, sums, squares in zip(
            weight_cols, *self._blocks.total(_power_sums, weight_cols)
        ):
            total = sums[-1]
            means = sums[:-1] / total
            squared_deviations = squares[:-1] - total * means**2
            squared_deviations[squared_deviations <= 1e-12 * squares[:-1]] = np.inf
            moments[weight_col] = (
                total,
                means,
                np.sqrt(max(total - squares[-1] / total, 0) / squared_deviations),
            )
        return moments

    def _minimise(
        self, objectives: Sequence[_Objective], solvers: Sequence[Search]
    ) -> list[np.ndarray]:
        def evaluate(params_by_fit: Mapping[int, np.ndarray]) -> list[Evaluation]:
            active = [objectives[index] for index in params_by_fit]
            weights = list(map(_Objective.weights, active, params_by_fit.values()))
            sums = self._blocks.total(
                partial(_gradients, [objective.loss for objective in active]),
                np.hstack(weights),
            )
            return list(
                map(
                    _Objective.evaluation, active, weights, np.hsplit(sums, len(active))
                )
            )

        return list(
            map(_Objective.weights, objectives, minimise_batched(solvers, evaluate))
        )

    def _is_trivial(self) -> bool:
        return len(self.classes) < 2 or not self._n_terms

    def _priors(self, weight_col: str | None = None) -> LinearModel:
        coefficients = np.zeros((len(self.classes), self._n_terms))
        return LinearModel(
            self.classes, coefficients, np.log(self.class_totals(weight_col))
        )


def _class_sums(block: Block, n_classes: int) -> np.ndarray:
    return block.term_sums(np.arange(n_classes)[:, None] == block.targets)


def _power_sums(block: Block, weight_cols: Sequence[str | None]) -> np.ndarray:
    """Return weighted feature ``sums[power - 1, weight_col, term]``, with the weights' own power sums appended."""
    weights = np.array(list(map(block.row_weights, weight_cols)))
    sums = np.column_stack([block.term_sums(weights).T, weights.sum(axis=1)])
    squares = np.column_stack([block.square_sums(weights).T, (weights**2).sum(axis=1)])
    return np.array([sums, squares])


def _gradients(
    losses: Sequence[_Loss], block: Block, weights: np.ndarray
) -> np.ndarray:
    """Return the gradient w.r.t. ``weights`` and a final row of loss values. ``losses`` split the columns evenly."""
    scores = block.scores(weights[:-1])
    scores += weights[-1][:, None]
    values = [
        loss(block, fit_scores)
        for loss, fit_scores in zip(losses, np.split(scores, len(losses)))
    ]
    return np.vstack(
        [
            block.term_sums(scores),
            scores.sum(axis=1),
            np.repeat(values, len(scores) // len(losses)),
        ]
    )


def _log_loss(weight_col: str | None, block: Block, scores: np.ndarray) -> float:
    weights = block.row_weights(weight_col)
    target_indices = (block.targets, np.arange(len(block.targets)))
    scores -= scores.max(axis=0)
    target_scores = scores[target_indices]
    sum_exp = np.exp(scores, out=scores).sum(axis=0)
    scores *= weights / sum_exp
    scores[target_indices] -= weights
    return weights @ (np.log(sum_exp) - target_scores)


def _hinge_loss(target: int, block: Block, scores: np.ndarray) -> float:
    signs = np.where(block.targets == target, 1.0, -1.0)
    margin_violations = np.maximum(1 - signs * scores, 0)
    scores[:] = -signs * (margin_violations > 0)
    return margin_violations.sum()
