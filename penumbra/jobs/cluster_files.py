"""Cluster delimited text files, writing each iteration as text so the job can resume at any point.

Output directory layout::

    run.json                      the options, initial centers and input fingerprint
    quarantine/                   invalid lines, with a rejection reason (Parquet)
    passes/iteration=<t>/
        memberships/              computed from the centers before the iteration
        centers/, clusters/       state after the iteration, if any center moved
        model.json                model checkpoint
    final/
        memberships/, centers/, clusters/, model.json, report.json
    _unfinished/                  staging area for in-progress or interrupted iterations

Each top-level output and each iteration is committed atomically, so ``passes`` never contains a
partial iteration. A resumed run rewrites the interrupted iteration from scratch.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit, xxhash64

from penumbra.model import Model
from penumbra.operators.blocks import scan_blocks
from penumbra.operators.scoring import score
from penumbra.operators.training import advance, random_initial_centers
from penumbra.operators.validation import NoPointsError
from penumbra.runtime import storage
from penumbra.runtime.frames import (
    cached,
    run_concurrently,
    create_small_dataframe,
    union_all,
)
from penumbra.settings import DEFAULT_CLUSTER_COUNT, DEFAULT_SEED, Settings
from penumbra.sinks.text import write_centers, write_clusters, write_memberships
from penumbra.sources import text

log = logging.getLogger(__name__)

WriteHook = Callable[[Model, str], None]


@dataclass(frozen=True)
class FileOptions:
    """Training and input parsing options.

    Attributes:
        separator: The field separator, as a Java regular expression.
        k: The number of points to sample, using ``seed``, as initial centers. In that case the
            number of features is inferred from the first line.
        centers_path: A file of comma-separated initial centers to use instead of sampling.
    """

    settings: Settings = Settings()
    separator: str = text.DEFAULT_SEPARATOR
    k: int = DEFAULT_CLUSTER_COUNT
    seed: int = DEFAULT_SEED
    centers_path: str | None = None


@dataclass(frozen=True)
class FileRun:
    """The fitted ``model`` of a completed run and the number of valid input points."""

    model: Model
    n_points: int


def cluster_files(
    spark: SparkSession,
    input_path: str,
    out_dir: str,
    options: FileOptions = FileOptions(),
    *,
    before_write: WriteHook | None = None,
) -> FileRun:
    """Run the clustering job. Fails if ``out_dir`` already exists or no line is a valid point.

    Args:
        before_write: Called with the model and the output name just before each output of an
            iteration is written. If it raises, the run stops with that iteration uncommitted and
            can be resumed.
    """
    storage.require_absent(spark, out_dir)
    provided_centers = (
        text.read_centers(spark, options.centers_path) if options.centers_path else None
    )
    dim = (
        text.infer_field_count(spark, input_path, options.separator)
        if provided_centers is None
        else len(provided_centers[0])
    )
    with _cache_parsed_lines(spark, input_path, options.separator, dim) as lines:
        fingerprint = _compute_input_fingerprint(lines)
        if not fingerprint["n_points"]:
            storage.write_once(text.rejected_lines(lines), f"{out_dir}/quarantine")
            raise NoPointsError(
                f"no line is a point with {dim} features; see {out_dir}/quarantine"
            )
        # Derive IDs from the features so seeded sampling does not depend on how files are split.
        points = text.accepted_lines(lines).withColumn("point_id", xxhash64("features"))
        initial_centers = (
            random_initial_centers(points, options.k, options.seed, dim)
            if provided_centers is None
            else provided_centers
        )
        with storage.publishing(spark, f"{out_dir}/run.json") as staging_path:
            manifest = {
                "options": asdict(options),
                "start": initial_centers.tolist(),
                "input": fingerprint,
            }
            storage.write_json(spark, staging_path, manifest)
        initial_run = FileRun(
            Model(initial_centers, options.settings), fingerprint["n_points"]
        )
        return _complete_run(lines, initial_run, out_dir, before_write)


def resume_cluster_files(
    spark: SparkSession,
    input_path: str,
    out_dir: str,
    options: FileOptions | None = None,
    *,
    before_write: WriteHook | None = None,
) -> FileRun:
    """Resume an interrupted run from its last checkpoint, without rewriting completed iterations.

    Options are read from the output directory. If ``options`` is provided, it must match them.
    The input points must also match those of the original run.
    """
    if not storage.exists(spark, f"{out_dir}/run.json"):
        raise FileNotFoundError(f"{out_dir} holds no run to resume")
    manifest = storage.read_json(spark, f"{out_dir}/run.json")
    if options is not None and asdict(options) != manifest["options"]:
        raise ValueError(
            f"cannot resume with other settings; the run used {manifest['options']}"
        )

    if completed_passes := list_completed_passes(spark, out_dir):
        model = Model.load(
            spark, f"{pass_folder(out_dir, completed_passes[-1])}/model.json"
        )
    else:
        model = Model(
            np.array(manifest["start"]), Settings(**manifest["options"]["settings"])
        )
    with _cache_parsed_lines(
        spark, input_path, manifest["options"]["separator"], model.start.shape[1]
    ) as lines:
        if _compute_input_fingerprint(lines) != manifest["input"]:
            raise ValueError("cannot resume: the input no longer holds the same points")
        return _complete_run(
            lines, FileRun(model, manifest["input"]["n_points"]), out_dir, before_write
        )


def pass_folder(out_dir: str, iteration: int) -> str:
    """Return the output directory for an iteration."""
    return f"{out_dir}/passes/iteration={iteration}"


def list_completed_passes(spark: SparkSession, out_dir: str) -> list[int]:
    """List the iterations that have been committed."""
    return storage.list_partition_values(spark, f"{out_dir}/passes", "iteration")


def read_final_clusters(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read each final cluster's ``cluster_id``, ``center`` and ``n_points`` from the text output."""
    return _read_cluster_states(spark, {0: f"{out_dir}/final"}).drop("iteration")


def read_pass_clusters(spark: SparkSession, out_dir: str) -> DataFrame:
    """Like :func:`read_final_clusters`, but for every ``iteration`` in which a center moved."""
    pass_dirs = {
        iteration: pass_folder(out_dir, iteration)
        for iteration in list_completed_passes(spark, out_dir)
    }
    dirs_with_centers = {
        n: path
        for n, path in pass_dirs.items()
        if storage.exists(spark, f"{path}/centers")
    }
    return _read_cluster_states(spark, dirs_with_centers)


def _read_cluster_states(spark: SparkSession, pass_dirs: dict[int, str]) -> DataFrame:
    rows = (
        (iteration, *cluster)
        for iteration, pass_dir in pass_dirs.items()
        for cluster in enumerate(text.read_centers(spark, f"{pass_dir}/centers"))
    )
    centers = create_small_dataframe(
        spark, rows, "iteration int, cluster_id int, center array<double>"
    )
    if not pass_dirs:
        return centers.selectExpr("*", "0L AS n_points")
    assignments = union_all(
        text.read_clusters(spark, f"{pass_dir}/clusters").withColumn(
            "iteration", lit(iteration)
        )
        for iteration, pass_dir in pass_dirs.items()
    )
    keys = ["iteration", "cluster_id"]
    cluster_sizes = assignments.groupBy(keys).agg(count("*").alias("n_points"))
    return centers.join(broadcast(cluster_sizes), keys, "left").fillna(0, "n_points")


def _cache_parsed_lines(
    spark: SparkSession, input_path: str, separator: str, dim: int
) -> AbstractContextManager[DataFrame]:
    """Cache valid lines' features and rejected lines' provenance. This is the job's only cache."""
    lines = text.validate_lines(text.read_points(spark, input_path, separator), dim)
    return cached(
        lines.selectExpr(
            "if(reason IS NULL, features, NULL) AS features",
            "if(reason IS NULL, NULL, file_name) AS file_name",
            "line_text",
            "reason",
        )
    )


def _compute_input_fingerprint(lines: DataFrame) -> dict[str, int]:
    """Return the count and an order-independent checksum of the valid points."""
    checksum = F.sum(F.hash("features").cast("decimal(10)"))
    n_points, total = text.accepted_lines(lines).agg(count("*"), checksum).first()
    return {"n_points": n_points, "checksum": int(total or 0)}


def _complete_run(
    lines: DataFrame, run: FileRun, out_dir: str, hook: WriteHook | None
) -> FileRun:
    """Continue training from ``run.model`` and write any missing outputs."""
    spark = lines.sparkSession
    points = text.accepted_lines(lines).select("features")
    model = run.model
    blocks = scan_blocks(points, run.model.start.shape[1])

    # Compute each iteration while the previous step's output is still being written.
    pending_write = partial(
        storage.write_once, text.rejected_lines(lines), f"{out_dir}/quarantine"
    )
    while not model.finished:
        model, _ = run_concurrently(
            spark, partial(advance, blocks, model), pending_write
        )
        pending_write = partial(_write_pass, points, model, out_dir, hook)
    pending_write()

    if not storage.exists(spark, f"{out_dir}/final"):
        report = {
            "stop_reason": model.stop_reason,
            "passes": model.passes,
            "points": run.n_points,
        }
        writers = _build_writers(points, model, model.centers, with_clusters=True)
        writers["report.json"] = partial(storage.write_json, spark, document=report)
        with storage.publishing(spark, f"{out_dir}/final") as staging_dir:
            run_concurrently(
                spark,
                *(partial(writers[name], f"{staging_dir}/{name}") for name in writers),
            )
    log.info("stopped after %d moving passes: %s", model.passes, model.stop_reason)
    return FileRun(model, run.n_points)


def _write_pass(
    points: DataFrame, model: Model, out_dir: str, hook: WriteHook | None
) -> None:
    """Write the latest iteration to a staging directory, then commit it to ``passes`` by rename."""
    spark = points.sparkSession
    iteration = len(model.steps) - 1
    staging_dir = f"{out_dir}/_unfinished/pass-{iteration}-{uuid.uuid4().hex}"
    writers = _build_writers(
        points, model, model.steps[-1].before, with_clusters=not model.converged
    )

    def write_output(name: str) -> None:
        if hook:
            hook(model, name)
        writers[name](f"{staging_dir}/{name}")

    run_concurrently(spark, *(partial(write_output, name) for name in writers))
    storage.rename(spark, staging_dir, pass_folder(out_dir, iteration))


def _build_writers(
    points: DataFrame, model: Model, membership_centers: np.ndarray, with_clusters: bool
) -> dict[str, Callable[[str], None]]:
    """Map output names to writers. Memberships use ``membership_centers``, the rest the model."""
    spark = points.sparkSession
    scored = score(points, membership_centers, model.settings, columns=["memberships"])
    writers = {
        "memberships": partial(write_memberships, scored),
        "model.json": partial(model.save, spark),
    }
    if with_clusters:
        assignments = score(points, model.centers, columns=["cluster_id"])
        writers["centers"] = partial(write_centers, model.center_table(spark))
        writers["clusters"] = partial(write_clusters, assignments)
    return writers
