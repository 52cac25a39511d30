import json
import os
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from numpy.testing import assert_allclose

from penumbra import (
    FileOptions,
    NoPointsError,
    Settings,
    cluster_files,
    ingest_files,
    resume_cluster_files,
    score_files,
)
from penumbra.cli import main
from penumbra.jobs import ingest
from penumbra.jobs.cluster_files import (
    list_completed_passes,
    pass_folder,
    read_pass_clusters,
)
from penumbra.jobs.ingest import read_ingested
from penumbra.runtime.frames import session_options, create_small_dataframe
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.samples import TWO_BLOBS, read_output_lines, create_points_df, write_files

# Synthetic test data, including deliberately malformed lines.
READINGS = {
    "a.csv": ["size,price", "0,2", "1,N/A", "2,0,,"],
    "b.csv": ["10,10", "", "10,12", "1,-Infinity", ",", "12,10"],
}
REJECTED = [
    ("a.csv", "1,N/A", "bad_token"),
    ("b.csv", "", "dimension"),
    ("b.csv", ",", "empty"),
    ("b.csv", "1,-Infinity", "non_finite"),
]


@pytest.fixture
def readings(tmp_path):
    return write_files(tmp_path / "readings", READINGS)


@pytest.fixture
def options(tmp_path):
    centers_path = write_files(tmp_path / "centers", {"start.txt": ["0,0", "10,10"]})
    return FileOptions(Settings(fuzziness=2), centers_path=centers_path)


def read_output_vectors(directory) -> list[list[float]]:
    return [
        [float(field) for field in line.strip("[]").split(",")]
        for line in read_output_lines(directory)
    ]


def list_output_dirs(directory) -> list[str]:
    return sorted(path.name for path in Path(directory).iterdir() if path.is_dir())


def collect_sorted_rows(df) -> list:
    return sorted(df.drop("source").collect())


def make_interrupt_hook(iteration: int):
    def hook(model, output_name):
        if len(model.steps) > iteration and output_name == "clusters":
            raise InterruptedError

    return hook


def test_run_writes_every_pass_and_final_result(spark, readings, options, out_dir):
    run = cluster_files(spark, readings, out_dir, options)
    initial = [[0, 0], [10, 10]]
    final, _ = brute_force.fit(TWO_BLOBS, initial, m=2)
    update_dir, converged_dir = (
        pass_folder(out_dir, pass_num)
        for pass_num in list_completed_passes(spark, out_dir)
    )

    assert run.n_points == 6 and list_output_dirs(converged_dir) == ["memberships"]
    for directory, centers in (
        (update_dir, initial),
        (converged_dir, final),
        (f"{out_dir}/final", final),
    ):
        expected = brute_force.memberships(TWO_BLOBS, centers, m=2).tolist()
        assert_same_rows(read_output_vectors(f"{directory}/memberships"), expected)
    for directory in (update_dir, f"{out_dir}/final"):
        assert_allclose(read_output_vectors(f"{directory}/centers"), final, rtol=1e-9)
        assert (
            sorted(read_output_vectors(f"{directory}/clusters/cluster_id=0"))
            == TWO_BLOBS[:3]
        )
        assert (
            sorted(read_output_vectors(f"{directory}/clusters/cluster_id=1"))
            == TWO_BLOBS[3:]
        )
    assert sorted(spark.read.parquet(f"{out_dir}/quarantine").collect()) == REJECTED
    report = json.loads(Path(out_dir, "final/report.json").read_text())
    assert report == {"stop_reason": "converged", "passes": 1, "points": 6}
    with pytest.raises(FileExistsError):
        cluster_files(spark, readings, out_dir, options)


def test_run_without_center_updates_writes_final_result(
    spark, readings, options, out_dir
):
    cluster_files(spark, readings, out_dir, replace(options, settings=Settings()))
    assert read_pass_clusters(spark, out_dir).isEmpty()
    assert read_output_lines(f"{out_dir}/final/centers") == ["0.0,0.0", "10.0,10.0"]
    assert len(read_output_lines(f"{out_dir}/final/clusters")) == 6


def test_run_without_valid_points_raises_and_writes_quarantine(
    spark, tmp_path, out_dir
):
    input_dir = write_files(tmp_path / "in", {"a.csv": ["x1,x2", "1"]})
    with pytest.raises(NoPointsError):
        cluster_files(spark, input_dir, out_dir)
    assert list_output_dirs(out_dir) == ["quarantine"]


@pytest.mark.parametrize("iteration", [0, 2])
def test_resumed_run_matches_uninterrupted_run(
    spark, readings, options, out_dir, iteration
):
    options = replace(options, settings=Settings(fuzziness=4, epsilon=0, max_iter=3))
    with pytest.raises(InterruptedError):
        cluster_files(
            spark,
            readings,
            out_dir,
            options,
            before_write=make_interrupt_hook(iteration),
        )
    assert list_completed_passes(spark, out_dir) == list(range(iteration))
    [staging_dir] = Path(out_dir, "_unfinished").iterdir()
    assert list_output_dirs(staging_dir) == ["centers", "memberships"]
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(out_dir, "passes").rglob("part-*")
    }

    assert (
        resume_cluster_files(spark, readings, out_dir).model.stop_reason == "max_iter"
    )
    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}
    expected = [
        (pass_num, cluster_id, center.tolist(), 3)
        for pass_num in range(3)
        for cluster_id, center in enumerate(
            brute_force.fit(TWO_BLOBS, [[0, 0], [10, 10]], 4, 0, max_iter=pass_num + 1)[
                0
            ]
        )
    ]
    assert_same_rows(read_pass_clusters(spark, out_dir).collect(), expected)

    cluster_files(spark, readings, f"{out_dir}-unbroken", options)
    for output_name in ("memberships", "centers", "clusters/*"):
        resumed, uninterrupted = (
            sorted(spark.read.text(f"{directory}/passes/*/{output_name}").collect())
            for directory in (out_dir, f"{out_dir}-unbroken")
        )
        assert resumed == uninterrupted


def test_seeded_initial_centers_are_independent_of_partitioning(
    spark, tmp_path, out_dir
):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": [f"{n % 300},{n % 2}" for n in range(1000)]}
    )
    options = FileOptions(Settings(max_iter=0), seed=3)
    initial_centers = []
    for split_size in ("700", "1m"):
        with session_options(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
            initial_centers.append(
                cluster_files(
                    spark, input_dir, f"{out_dir}-{split_size}", options
                ).model.start
            )
    assert (
        np.array_equal(*initial_centers)
        and len(np.unique(initial_centers[0], axis=0)) > 1
    )


def test_resume_rejects_changed_settings_or_input(spark, readings, options, out_dir):
    with pytest.raises(FileNotFoundError):
        resume_cluster_files(spark, readings, out_dir)
    with pytest.raises(InterruptedError):
        cluster_files(
            spark, readings, out_dir, options, before_write=make_interrupt_hook(0)
        )
    with pytest.raises(ValueError, match="other settings"):
        resume_cluster_files(
            spark, readings, out_dir, replace(options, settings=Settings(3))
        )
    write_files(Path(readings), {"a.csv": ["0,0", "0,2", "2,1"]})
    with pytest.raises(ValueError, match="same points"):
        resume_cluster_files(spark, readings, out_dir, options)


def test_scoring_reports_each_file_by_cluster(spark, readings, options, out_dir):
    report_df = score_files(spark, readings, options.centers_path, out_dir)
    max_memberships = brute_force.memberships(TWO_BLOBS, [[0, 0], [10, 10]], m=10).max(
        axis=1
    )
    expected = [
        ("a.csv", 0, 3, max_memberships[:3].mean()),
        ("b.csv", 1, 3, max_memberships[3:].mean()),
    ]
    assert_same_rows(report_df.collect(), expected)
    assert sorted(read_output_vectors(f"{out_dir}/clusters")) == TWO_BLOBS
    assert len(read_output_lines(f"{out_dir}/memberships")) == 6
    assert sorted(spark.read.parquet(f"{out_dir}/quarantine").collect()) == REJECTED


def test_incremental_ingest_loads_only_new_files(spark, readings, out_dir):
    first_load = [("a.csv", 2, 4, 0, 0, 1, 0, 3, 1), ("b.csv", 2, 6, 1, 1, 0, 1, 3, 0)]
    assert collect_sorted_rows(ingest_files(spark, readings, out_dir)) == first_load
    assert collect_sorted_rows(ingest_files(spark, readings, out_dir)) == first_load
    assert list_output_dirs(out_dir) == ["load=0"]

    write_files(
        Path(readings), {"c.txt": ["1|2|3", "0||0", "1|2"], "d.txt": [",,", "1"]}
    )
    separators_df = create_small_dataframe(
        spark, [("c.txt", r"\|")], "file_name string, sep_pattern string"
    )
    second_load = [("c.txt", 3, 3, 0, 1, 0, 0, 2, 1), ("d.txt", 0, 2, 1, 1, 0, 0, 0, 0)]
    assert (
        collect_sorted_rows(ingest_files(spark, readings, out_dir, separators_df))
        == first_load + second_load
    )
    points = read_ingested(spark, out_dir, "points").collect()
    assert len({row.point_id for row in points}) == len(points) == 8
    assert (
        collect_sorted_rows(read_ingested(spark, out_dir, "quarantine"))[:4] == REJECTED
    )


@pytest.mark.parametrize("inputs", [["d1", "d2"], ["d*"]])
def test_ingest_loads_same_named_files_from_different_directories(
    spark, tmp_path, out_dir, inputs
):
    write_files(tmp_path / "d1", {"data.csv": ["1,2", "3,4"]})
    write_files(tmp_path / "d2", {"data.csv": ["5,6,7"]})
    for pattern in [*inputs, "d*", "d2/data.csv"]:
        report_df = ingest_files(spark, str(tmp_path / pattern), out_dir)
    assert [row[:3] for row in collect_sorted_rows(report_df)] == [
        ("data.csv", 2, 2),
        ("data.csv", 3, 1),
    ]
    points = read_ingested(spark, out_dir, "points").collect()
    assert sorted(row.features for row in points) == [[1, 2], [3, 4], [5, 6, 7]]


@pytest.mark.parametrize("lines", [["1,3"], ["1,2", "3,4"]])
def test_ingest_is_idempotent_and_rejects_modified_files(
    spark, tmp_path, out_dir, lines
):
    for _ in range(2):
        report_df = ingest_files(
            spark, write_files(tmp_path / "in", {"a.csv": ["1,2"]}), out_dir
        )
    assert report_df.count() == 1
    with pytest.raises(ValueError, match="a.csv has changed"):
        ingest_files(spark, write_files(tmp_path / "in", {"a.csv": lines}), out_dir)


def test_ingest_batches_files_into_loads_and_skips_empty_files(
    spark, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr(ingest, "MAX_FILES_PER_LOAD", 2)
    input_dir = write_files(
        tmp_path / "in", {"a": ["1"], "b": ["2"], "c": ["3"], "d": [], "e": []}
    )
    assert ingest_files(spark, input_dir, out_dir).count() == 3
    assert list_output_dirs(out_dir) == ["load=0", "load=1"]


def test_ingest_infers_dimension_from_first_line_across_splits(
    spark, tmp_path, out_dir
):
    input_dir = write_files(tmp_path / "in", {"long.csv": ["1,2,3"] + ["1,2"] * 999})
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert ingest_files(spark, input_dir, out_dir).first()[:5] == (
            "long.csv",
            3,
            1000,
            0,
            999,
        )


def test_cli_fits_and_scores_files(spark, tmp_path, out_dir, capsys):
    input_dir = write_files(
        tmp_path / "in", {"a.txt": [f"{x};{y}" for x, y in TWO_BLOBS]}
    )
    fit_args = [
        "cluster-files",
        input_dir,
        out_dir,
        "--separator",
        ";",
        "--k",
        "1",
        "--max-iter",
        "1",
    ]
    assert main(fit_args) == main(["resume", input_dir, out_dir]) == 0
    assert (
        capsys.readouterr().out == "reached the pass limit after 1 moving passes\n" * 2
    )
    assert_allclose(
        read_output_vectors(f"{out_dir}/final/centers"), [np.mean(TWO_BLOBS, axis=0)]
    )
    assert main(fit_args) == 1 and "already exists" in capsys.readouterr().err

    score_args = ["--separator", ";", "--centers", f"{out_dir}/final/centers"]
    for command in ("score-files", "watch-files"):
        assert main([command, input_dir, str(tmp_path / command), *score_args]) == 0
        assert sorted(read_output_vectors(tmp_path / command / "clusters")) == TWO_BLOBS


def test_cli_ingests_files_and_clusters_tables(spark, readings, tmp_path, out_dir):
    assert main(["ingest-files", readings, str(tmp_path / "loaded")]) == 0
    create_points_df(spark, TWO_BLOBS).write.parquet(str(tmp_path / "table"))
    assert (
        main(["cluster-table", str(tmp_path / "table"), out_dir, "--fuzziness", "1"])
        == 1
    )
    assert not os.path.exists(out_dir)
    assert (
        main(["cluster-table", str(tmp_path / "loaded/*/points"), out_dir, "--k", "2"])
        == 0
    )
    assert spark.read.parquet(f"{out_dir}/clusters").count() == 6


def test_cli_runs_plans_and_feed_jobs(spark, odd_dir, tmp_path, out_dir):
    assert main(["plan", "write_centers", odd_dir, out_dir]) == 0
    assert (
        spark.read.parquet(f"{out_dir}/result").filter("set_name = 'live'").count() == 5
    )
    feed_path = f"{odd_dir}/point_feed.parquet"
    centers_path = f"{out_dir}/saved/set_name=live"
    assert (
        main(
            [
                "watch-feed",
                "drift",
                feed_path,
                str(tmp_path / "feed"),
                "--centers",
                centers_path,
            ]
        )
        == 0
    )
    assert "daily_drift" in list_output_dirs(tmp_path / "feed")
