"""Small synthetic datasets and helpers for inspecting query plans and output files."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import numpy as np
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from penumbra.runtime.frames import create_small_dataframe

TWO_BLOBS = [[0, 0], [0, 2], [2, 0], [10, 10], [10, 12], [12, 10]]
INVALID_2D_VECTORS = [
    None,
    [],
    [1],
    [1, 2, 3],
    [1, None],
    [1, math.nan],
    [-math.inf, 1],
]


def create_points_df(spark: SparkSession, vectors, **columns) -> DataFrame:
    """Create a points DataFrame with IDs from 0. Pass extra columns as ``name=(type, values)``."""
    features = [
        (
            None
            if vector is None
            else [None if value is None else float(value) for value in vector]
        )
        for vector in vectors
    ]
    rows = zip(
        range(len(features)), features, *(values for _, values in columns.values())
    )
    extra_fields = "".join(
        f", {name} {data_type}" for name, (data_type, _) in columns.items()
    )
    return create_small_dataframe(
        spark, rows, f"point_id bigint, features array<double>{extra_fields}"
    ).coalesce(3)


def make_blobs(centers, sizes, spread: float = 1.0, seed: int = 0) -> np.ndarray:
    """Generate shuffled Gaussian blobs around the given centers."""
    rng = np.random.default_rng(seed)
    points = np.repeat(np.array(centers, dtype=float), sizes, axis=0)
    return rng.permutation(points + rng.normal(scale=spread, size=points.shape))


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting the rows read from it."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def write_files(directory: Path, files: dict[str, list[str]]) -> str:
    directory.mkdir(exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def read_output_lines(directory) -> list[str]:
    """Read the lines of all part files under a directory, recursively."""
    part_files = sorted(Path(directory).rglob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]
