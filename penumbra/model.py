"""The clustering model, its training history, and the center update rule."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from penumbra.centers import center_table
from penumbra.runtime import storage
from penumbra.runtime.frames import create_small_dataframe
from penumbra.settings import Settings


@dataclass(frozen=True, eq=False)
class Step:
    """One training iteration. Every field has one entry per center.

    Attributes:
        before: The centers used to compute this iteration's memberships.
        sums: The u^m-weighted sum of the points, followed by the total weight: one weight per
            center, or one per feature if features may be missing.
        candidates: The weighted means. A coordinate with zero weight keeps its previous value.
        shifts: The distance from each center to its candidate.
        moved: Whether the shift exceeds the threshold, evaluated independently for each center.
    """

    before: np.ndarray
    sums: np.ndarray
    candidates: np.ndarray
    shifts: np.ndarray
    moved: np.ndarray

    @classmethod
    def from_sums(
        cls, centers: np.ndarray, sums: np.ndarray, settings: Settings
    ) -> Step:
        """Apply the update rule to one center set, or to a stack of them."""
        totals, weights = np.split(sums, [centers.shape[-1]], axis=-1)
        candidates = np.divide(totals, weights, out=centers.copy(), where=weights > 0)
        shifts = np.linalg.norm(candidates - centers, axis=-1)
        return cls(centers, sums, candidates, shifts, shifts > settings.threshold)

    @property
    def after(self) -> np.ndarray:
        """The updated centers, used as input to the next iteration."""
        return np.where(self.moved[..., None], self.candidates, self.before)

    @property
    def weights(self) -> np.ndarray:
        """The total weight of each candidate center."""
        return self.sums[..., self.before.shape[-1] :].max(axis=-1)


@dataclass(frozen=True, eq=False)
class Model:
    """Initial centers, settings, and iteration history. A new model has an empty history."""

    start: np.ndarray
    settings: Settings = Settings()
    steps: tuple[Step, ...] = ()

    @property
    def centers(self) -> np.ndarray:
        """The current centers, one row per cluster."""
        return self.steps[-1].after if self.steps else self.start

    @property
    def converged(self) -> bool:
        """Whether the last iteration left all centers unchanged."""
        return bool(self.steps) and not self.steps[-1].moved.any()

    @property
    def passes(self) -> int:
        """The number of iterations that moved at least one center."""
        return len(self.steps) - self.converged

    @property
    def stop_reason(self) -> str | None:
        """``converged`` or ``max_iter``, or None if training has not finished."""
        if self.converged:
            return "converged"
        return "max_iter" if len(self.steps) >= self.settings.max_iter else None

    @property
    def finished(self) -> bool:
        """Whether training has finished."""
        return self.stop_reason is not None

    def advanced(self, sums: np.ndarray) -> Model:
        """Return the model after one more iteration, given its current centers' weighted sums."""
        step = Step.from_sums(self.centers, sums, self.settings)
        return replace(self, steps=(*self.steps, step))

    def center_table(self, spark: SparkSession) -> DataFrame:
        """Return the current centers as a ``(cluster_id, center)`` DataFrame."""
        return center_table(spark, self.centers)

    def history(self, spark: SparkSession) -> DataFrame:
        """Return one row per iteration and cluster, with the center before and after the update."""
        rows = (
            (iteration, cluster, *values)
            for iteration, step in enumerate(self.steps)
            for cluster, values in enumerate(
                zip(
                    step.before,
                    step.candidates,
                    step.after,
                    step.weights,
                    step.shifts,
                    step.moved,
                )
            )
        )
        return create_small_dataframe(
            spark,
            rows,
            "iteration int, cluster_id int, center_before array<double>, candidate array<double>,"
            " center_after array<double>, total_weight double, shift double, moved boolean",
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return each iteration's candidate count, number of moved centers, and maximum shift.

        Only the last row has a ``stop_reason``.
        """
        reasons = [None] * (len(self.steps) - 1) + [self.stop_reason]
        rows = (
            (
                iteration,
                np.count_nonzero(step.weights),
                step.moved.sum(),
                step.shifts.max(),
                reason,
            )
            for iteration, (step, reason) in enumerate(zip(self.steps, reasons))
        )
        return create_small_dataframe(
            spark,
            rows,
            "iteration int, n_candidates int, n_moved int, max_shift double, stop_reason string",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Serialize the model losslessly to a new JSON file."""
        document = {
            "settings": asdict(self.settings),
            "start": self.start.tolist(),
            "sums": [step.sums.tolist() for step in self.steps],
        }
        storage.write_json(spark, path, document)

    def pin(self, spark: SparkSession, path: str) -> None:
        """Save the model or, if one exists at ``path``, verify that its centers and settings match.

        This keeps a restarted job from mixing the results of two models in one table.
        """
        if not storage.exists(spark, path):
            with storage.publishing(spark, path) as staging_path:
                self.save(spark, staging_path)
        saved = Model.load(spark, path)
        if saved.settings != self.settings or not np.array_equal(
            saved.centers, self.centers
        ):
            raise ValueError(f"the centers or settings differ from those in {path}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        """Load a model written by :meth:`save`. An unfinished model can resume training."""
        document = storage.read_json(spark, path)
        model = cls(np.array(document["start"]), Settings(**document["settings"]))
        for sums in document["sums"]:
            model = model.advanced(np.array(sums))
        return model
