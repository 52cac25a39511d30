"""Validating a manually entered table of fit requests and converting it to unfitted models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields

import numpy as np
from pyspark.sql import DataFrame

from penumbra.model import Model
from penumbra.runtime.frames import collect_bounded
from penumbra.settings import Settings


@dataclass(frozen=True)
class ValidatedRequests:
    """Unfitted models for ``accepted`` runs and errors for ``rejected`` runs, keyed by run name."""

    accepted: dict[str, Model]
    rejected: dict[str, str]


def validate_requests(
    requests: DataFrame, center_sets: Mapping[str, np.ndarray], dim: int
) -> ValidatedRequests:
    """Validate rows of ``run_name``, ``set_name`` and any of the fields of :class:`Settings`.

    A setting that is null or has no column takes its default. ``set_name`` must be the exact name
    of a center set with ``dim`` coordinates.
    """
    columns = [
        field.name for field in fields(Settings) if field.name in requests.columns
    ]
    validated = ValidatedRequests({}, {})
    for row in sorted(
        collect_bounded(requests, "requested runs"), key=lambda row: row.run_name
    ):
        try:
            settings = Settings(
                **{name: row[name] for name in columns if row[name] is not None}
            )
            initial_centers = _get_center_set(center_sets, row.set_name, dim)
        except ValueError as error:
            validated.rejected[row.run_name] = str(error)
        else:
            validated.accepted[row.run_name] = Model(initial_centers, settings)
    return validated


def _get_center_set(
    center_sets: Mapping[str, np.ndarray], name: str | None, dim: int
) -> np.ndarray:
    if name not in center_sets:
        raise ValueError(f"there is no center set named {name!r}")
    if center_sets[name].shape[1] != dim:
        raise ValueError(f"the centers of set {name!r} do not have {dim} coordinates")
    return center_sets[name]
