"""Linear SVM that minimizes the summed hinge loss plus half the squared L2 norm, on standardized features.

When many rows are similar, Spark ML's ``LinearSVC`` stalls where the hinge loss is non-differentiable and can stop
over 1% above the optimal objective, as a test shows. This solver uses Newton's method on a smoothed hinge loss,
gradually reducing the smoothing, and converges in about ten passes. Each row only contributes to the sums of its
active terms, so the cost of a pass does not depend on the number of categorical levels.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.stat import Summarizer
from pyspark.sql import functions as F

from wardline.models.examples import Examples, as_matrix, with_features
from wardline.models.linear import LinearModel, NotConvergedError

MAX_PASSES = 500
# Training stops when the duality gap puts the objective within roughly this relative tolerance of the optimum.
TOLERANCE = 1e-3
# Each pass evaluates all of these Newton step sizes, which avoids extra passes for a line search.
STEP_LENGTHS = (1, 1 / 2, 1 / 4, 1 / 12, 1 / 48, 1 / 256)


@dataclass(frozen=True)
class Scaling:
    """Parameters that standardize the training features to zero mean and unit sample standard deviation.

    A constant feature has a scale factor of 0.
    """

    means: np.ndarray
    factors: np.ndarray

    @classmethod
    def of(cls, examples: Examples) -> Self:
        if not examples.train_count:
            return cls(*np.zeros((2, len(examples.design.names))))
        moments = Summarizer.metrics("mean", "std").summary(F.col("features"))
        ((means, stddevs),) = (
            with_features(examples.train, examples.design).select(moments).first()
        )
        return cls(
            means.toArray(),
            1 / np.where(stddevs.toArray() > 0, stddevs.toArray(), np.inf),
        )

    def undo(self, model: LinearModel) -> LinearModel:
        """Return an equivalent model that produces the same margins on unscaled features."""
        intercept, *weights = self.raw_weights(
            np.array([[model.intercept, *model.coefficients.values()]])
        )[0].tolist()
        return replace(
            model,
            intercept=intercept,
            coefficients=dict(zip(model.coefficients, weights, strict=True)),
        )

    def raw_weights(self, weights: np.ndarray) -> np.ndarray:
        """Convert each row of weights (intercept first) to the original feature scale."""
        scaled = weights[:, 1:] * self.factors
        return np.column_stack([weights[:, 0] - scaled @ self.means, scaled])

    def standardized_sums(self, sums: np.ndarray) -> np.ndarray:
        """Convert sums of raw terms along the last axis (constant term first) to sums of standardized terms."""
        constant = sums[..., :1]
        return np.concatenate(
            [constant, (sums[..., 1:] - constant * self.means) * self.factors], axis=-1
        )


def fit_svm(
    examples: Examples, label: str, scaling: Scaling, max_passes: int = MAX_PASSES
) -> LinearModel:
    """Fit a linear SVM on the standardized training features. Raise ``NotConvergedError`` if it does not converge."""
    design = examples.design
    if examples.has_both_classes(label):
        intercept, *weights = _minimize(examples, label, scaling, max_passes).tolist()
    else:
        intercept = 1.0 if examples.train_positives[label] else -1.0
        weights = [0.0] * len(design.names)
    return LinearModel(
        design,
        intercept,
        dict(zip(design.names, weights, strict=True)),
        gives_probability=False,
    )


def _minimize(
    examples: Examples, label: str, scaling: Scaling, max_passes: int
) -> np.ndarray:
    """Return the weights that minimize the objective, with the unpenalized intercept first."""
    num_terms = 1 + len(scaling.means)
    penalty_mask = np.arange(num_terms) > 0
    candidates = np.zeros((1, num_terms))
    smoothing = 1.0
    for _ in range(max_passes):
        indices, totals = _aggregate_loss_terms(
            examples, label, scaling.raw_weights(candidates), smoothing
        )
        penalties = (penalty_mask * candidates**2).sum(axis=1) / 2
        best = np.argmin(totals[:, 0] + penalties)
        sums = np.bincount(indices, totals[best], 3 + num_terms + num_terms**2)
        weights, (_, hinge_loss, duality_gap), derivatives = (
            candidates[best],
            sums[:3],
            sums[3:].reshape(-1, num_terms),
        )
        derivatives = scaling.standardized_sums(derivatives)
        gradient = derivatives[0] + penalty_mask * weights
        step = -np.linalg.solve(
            scaling.standardized_sums(derivatives[1:].T) + np.diag(penalty_mask),
            gradient,
        )

        newton_decrement_sq = -gradient @ step
        if duality_gap + newton_decrement_sq <= TOLERANCE * (
            hinge_loss + penalties[best]
        ):
            return weights
        if newton_decrement_sq < duality_gap:
            smoothing /= 4
        candidates = weights + np.outer(STEP_LENGTHS, step)
    raise NotConvergedError(
        f"the support vector machine of {label} did not converge in {max_passes} passes"
    )


def _aggregate_loss_terms(
    examples: Examples, label: str, candidates: np.ndarray, smoothing: float
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the training rows' loss terms into a sparse vector per candidate. Return the sorted indices and totals.

    Each vector holds the smoothed loss, the hinge loss, the duality gap due to smoothing, the gradient and the Hessian.
    """
    num_numeric = len(examples.design.numeric)
    num_terms = candidates.shape[1]
    level_counts = np.array(
        [len(levels) for levels in examples.design.levels.values()], int
    )
    candidate_cols = [f"candidate_{i}" for i in range(len(candidates))]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numeric_values, levels = np.hsplit(as_matrix(batch["x"]), [num_numeric])
            indicator_idx = (
                num_terms
                - np.cumsum(level_counts[::-1])[::-1]
                + np.minimum(levels.astype(int), level_counts - 1)
            )
            term_idx = np.column_stack(
                [np.tile(np.arange(1 + num_numeric), (len(batch), 1)), indicator_idx]
            )
            sign = 2 * batch[label].to_numpy()[:, None] - 1
            signed_x = sign * np.column_stack(
                [np.ones(len(batch)), numeric_values, levels < level_counts]
            )
            hessian_idx = (
                num_terms * (1 + term_idx[:, :, None]) + term_idx[:, None]
            ).reshape(len(batch), -1)
            outer_products = (signed_x[:, :, None] * signed_x[:, None]).reshape(
                len(batch), -1
            )
            unique_idx, inverse_idx = np.unique(
                np.hstack([term_idx, hessian_idx]), return_inverse=True
            )

            sums = {"cell": np.concatenate([range(3), 3 + unique_idx])}
            for name, weights in zip(candidate_cols, candidates, strict=True):
                violation = 1 - (weights[term_idx] * signed_x).sum(
                    axis=1, keepdims=True
                )
                smooth_abs = np.hypot(violation, smoothing)
                hinge_loss = np.maximum(violation, 0)
                slope = (1 + violation / smooth_abs) / 2
                losses = [
                    ((violation + smooth_abs) / 2).sum(),
                    hinge_loss.sum(),
                    (hinge_loss - slope * violation).sum(),
                ]
                derivatives = np.hstack(
                    [
                        -slope * signed_x,
                        smoothing**2 / (2 * smooth_abs**3) * outer_products,
                    ]
                )
                sums[name] = np.concatenate(
                    [losses, np.bincount(inverse_idx.ravel(), derivatives.ravel())]
                )
            yield pa.record_batch(sums)

    schema = ", ".join(["cell bigint", *(f"{name} double" for name in candidate_cols)])
    partial_sums = examples.train.select("x", label).mapInArrow(
        compute_partial_sums, schema
    )
    indices, *totals = (
        partial_sums.groupBy("cell")
        .sum(*candidate_cols)
        .toArrow()
        .sort_by("cell")
        .columns
    )
    return indices.to_numpy(), np.array([total.to_numpy() for total in totals])
