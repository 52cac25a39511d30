"""Single-pass online training of cluster centers, with daily updates and exponential decay."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import StreamingQuery

from penumbra.centers import Centers
from penumbra.model import Model, Step
from penumbra.operators.blocks import scan_blocks
from penumbra.operators.training import iteration_statistic
from penumbra.operators.validation import valid_points
from penumbra.runtime.frames import collect_bounded, first_rows, create_small_dataframe
from penumbra.settings import Settings
from penumbra.streaming.context import StreamContext, TableSpec
from penumbra.streaming.ledger import ID_SCHEMA, epoch_hours_for_day

POINT_SCHEMA = f"{ID_SCHEMA}, features array<double>"
MODELS = TableSpec(
    "models",
    "arrival_date date, cluster_id int, center array<double>, total_weight double,"
    " center_before array<double>, weighted_sum array<double>",
    keys=("arrival_date", "cluster_id"),
)


@dataclass(frozen=True, eq=False)
class DailyModel:
    """State of one day's training step, which can accumulate more points from that day.

    Attributes:
        day: Arrival date. ``date.min`` is the sentinel for the state before the first step.
        before: Model at the start of the day, used to compute all of that day's memberships.
        sums: Decayed weighted sums from earlier days, plus this day's sums so far.
    """

    day: date
    before: Model
    sums: np.ndarray

    @property
    def centers(self) -> np.ndarray:
        """The updated centers after this step."""
        return Step.from_sums(
            self.before.centers, self.sums, self.before.settings
        ).after

    def on(self, day: date, decay: float) -> DailyModel:
        """Return this step if it is for ``day``; otherwise start a new one with decayed sums."""
        if day == self.day:
            return self
        return DailyModel(
            day, Model(self.centers, self.before.settings), self.sums * decay
        )

    def adding(self, points: DataFrame) -> DailyModel:
        """Return a copy of this step with ``points`` added to its weighted sums."""
        blocks = scan_blocks(points, self.before.centers.shape[1])
        return replace(
            self,
            sums=self.sums + blocks.total(iteration_statistic(blocks, self.before)),
        )


def learn_centers(
    context: StreamContext,
    feed: DataFrame,
    start: Centers,
    settings: Settings,
    decay: float = 0.5,
) -> list[StreamingQuery]:
    """Run one training step per ``arrived_at`` date and upsert each step's model into ``models``.

    A step multiplies the running sums by ``decay``, adds the day's points, and applies the standard
    update rule. A day may span batches and a batch may span days. The models do not depend on read
    order: if points arrive for an earlier day, subsequent steps are recomputed from the job's
    batch log. An in-order feed is processed in a single pass.
    """
    if not 0 <= decay <= 1:
        raise ValueError(f"decay must be from 0 to 1, not {decay}")
    initial_model = Model(context.pin(start, settings), settings)
    table = context.table(MODELS)
    batch_log = context.ledger(POINT_SCHEMA)

    def update_models(points: DataFrame, batch_id: int) -> None:
        if batch_id <= table.version or not (
            batch_days := _distinct_arrival_dates(points)
        ):
            return
        first_day = min(batch_days)
        stored_df = table.read()
        step = _get_latest_model(
            stored_df.filter(col("arrival_date") <= first_day), initial_model
        )
        replay_days = _distinct_arrival_dates(
            stored_df.filter(col("arrival_date") > first_day)
        )
        steps = []
        for day in sorted(batch_days | replay_days):
            day_df = points.filter(col("arrival_date") == day).select("features")
            if day in replay_days:
                day_df = day_df.union(
                    batch_log.read(epoch_hours_for_day(day), before=batch_id).select(
                        "features"
                    )
                )
            step = step.on(day, decay).adding(day_df)
            steps.append(step)
        table.upsert(_model_rows(context.spark, steps), batch_id)

    valid_df = valid_points(feed, initial_model.centers.shape[1]).selectExpr(
        "point_id", "arrived_at", "features", "date(arrived_at) AS arrival_date"
    )
    return [context.each_new_batch(valid_df, update_models, remember=POINT_SCHEMA)]


def read_models(context: StreamContext) -> DataFrame:
    """Read the updated ``center`` and ``total_weight`` per ``arrival_date`` and ``cluster_id``."""
    return context.table(MODELS).read().drop("center_before", "weighted_sum")


def _distinct_arrival_dates(df: DataFrame) -> set[date]:
    return {
        day for (day,) in collect_bounded(df.select("arrival_date").distinct(), "days")
    }


def _get_latest_model(models: DataFrame, initial_model: Model) -> DailyModel:
    k, dim = initial_model.centers.shape
    rows = first_rows(models, k, desc("arrival_date"), "cluster_id")
    if not rows:
        return DailyModel(date.min, initial_model, np.zeros((k, dim + 1)))
    previous_model = Model(
        np.array([row.center_before for row in rows]), initial_model.settings
    )
    sums = np.array([[*row.weighted_sum, row.total_weight] for row in rows])
    return DailyModel(rows[0].arrival_date, previous_model, sums)


def _model_rows(spark: SparkSession, steps: list[DailyModel]) -> DataFrame:
    rows = (
        (step.day, cluster_id, *values)
        for step in steps
        for cluster_id, values in enumerate(
            zip(step.centers, step.sums[:, -1], step.before.centers, step.sums[:, :-1])
        )
    )
    return create_small_dataframe(spark, rows, MODELS.schema).coalesce(1)
