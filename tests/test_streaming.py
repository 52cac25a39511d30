"""Streaming job tests using micro-batch input and a deleted commit to simulate a crash."""

from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from penumbra import Settings
from penumbra.runtime.frames import create_small_dataframe
from penumbra.sources.tables import SCHEMAS
from penumbra.streaming import files, monitors, online
from penumbra.streaming.context import StreamContext, await_all, read_feed
from penumbra.streaming.ledger import epoch_hours_for_day
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.samples import TWO_BLOBS, read_output_lines, write_files

CENTERS = [[0.0], [10.0]]
SETTINGS = Settings(fuzziness=2)


def at(day: int, hour: int) -> datetime:
    return datetime(2025, 3, day, hour)


READINGS = {
    1: (7, at(8, 23), at(8, 23), [1.0]),
    2: (7, at(9, 2), at(9, 2), [9.0]),
    3: (None, at(9, 2), at(9, 8), [2.0]),
    4: (8, None, at(9, 9), [12.0]),
    5: (7, at(8, 23), at(10, 1), [30.0]),
    6: (7, at(9, 2), at(9, 3), [3.0]),
    7: (7, at(10, 5), at(10, 5), [None]),
}
MICRO_BATCHES = [[1, 2, 2, 7], [3, 6, 1], [4, 5, 7, 3]]
INTERLEAVED_BATCHES = [[7], [5, 1], [2, 4], [3, 6]]


def shares(*point_ids: int, centers=CENTERS) -> np.ndarray:
    return brute_force.memberships(
        [READINGS[point_id][3] for point_id in point_ids], centers, m=2
    )


def values(*point_ids: int) -> np.ndarray:
    return np.array([READINGS[point_id][3][0] for point_id in point_ids])


def delete_checkpoint_commit(context: StreamContext, batch_id: int) -> None:
    for commits_dir in Path(context.path("checkpoints")).glob("*/commits"):
        for file in commits_dir.iterdir():
            if file.name.strip(".").split(".")[0] == str(batch_id):
                file.unlink()


@pytest.fixture
def deliver(spark, tmp_path, out_dir):
    def run_job(job, batches=MICRO_BATCHES) -> StreamContext:
        context = StreamContext(spark, out_dir)
        for batch_id, point_ids in enumerate(batches):
            rows = [(point_id, *READINGS[point_id]) for point_id in point_ids]
            batch_df = create_small_dataframe(
                spark, rows, SCHEMAS["point_feed"]
            ).coalesce(1)
            batch_df.write.parquet(f"{tmp_path}/feed/{batch_id}")
            await_all(job(context, read_feed(spark, f"{tmp_path}/feed")))
            if batch_id == 1:
                delete_checkpoint_commit(context, batch_id)
        return context

    return run_job


@pytest.mark.parametrize("deliveries", [MICRO_BATCHES, MICRO_BATCHES[::-1]])
def test_scores_each_point_exactly_once(spark, deliver, deliveries):
    context = deliver(
        partial(monitors.score_feed, centers=CENTERS, settings=SETTINGS), deliveries
    )
    expected = [
        (n, READINGS[n][0], shares(n).argmax(), shares(n).max()) for n in range(1, 7)
    ]
    assert_same_rows(monitors.read_assignments(context).collect(), expected)
    quarantine_df = spark.read.parquet(context.path("quarantine")).select(
        "point_id", "reason"
    )
    assert quarantine_df.collect() == [(7, "bad_token")]


def test_score_feed_reads_input_once_without_state_store(spark, tmp_path, out_dir):
    rows = [(point_id, *reading) for point_id, reading in READINGS.items()]
    create_small_dataframe(spark, rows, SCHEMAS["point_feed"]).write.parquet(
        f"{tmp_path}/feed"
    )
    feed_df = read_feed(spark, f"{tmp_path}/feed")
    [query] = monitors.score_feed(StreamContext(spark, out_dir), feed_df, CENTERS)
    await_all([query])
    [progress] = query.recentProgress
    assert (progress.numInputRows, progress.stateOperators) == (len(rows), [])


def test_ledger_read_scans_only_requested_hours(deliver):
    ledger = deliver(partial(monitors.score_feed, centers=CENTERS)).ledger()
    seen_df = ledger.read([epoch_hours_for_day(date(2025, 3, 9))[8]], before=3)
    assert [row.point_id for row in seen_df.collect()] == [3]
    assert all("batch=1" in file for file in seen_df.inputFiles())


def test_query_keeps_running_with_trigger_interval(spark, tmp_path, out_dir):
    context = StreamContext(spark, out_dir, interval="1 second")
    landing_dir = tmp_path / "landing"
    lines_df = files.watch_lines(spark, write_files(landing_dir, {}))
    [query] = files.cluster_landing_files(context, lines_df, CENTERS)
    try:
        assert files.read_running_clusters(context).isEmpty()
        for name in ("a", "b"):
            write_files(landing_dir, {f".{name}": ["9"]})
            (landing_dir / f".{name}").rename(landing_dir / name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert read_output_lines(context.path("clusters/cluster_id=1")) == ["9.0", "9.0"]


def test_rejects_restart_with_different_centers(spark, deliver, tmp_path):
    context = deliver(partial(monitors.track_sources, centers=CENTERS), [[1]])
    with pytest.raises(ValueError, match="differ"):
        monitors.track_sources(
            context, read_feed(spark, f"{tmp_path}/feed"), CENTERS[::-1]
        )


def test_hourly_sizes_exclude_only_undated_points_and_points_past_max_delay(
    spark, deliver
):
    job_kwargs = {
        "centers": CENTERS,
        "settings": SETTINGS,
        "max_delay": timedelta(hours=6),
    }
    context = deliver(
        partial(monitors.track_hourly_sizes, **job_kwargs), MICRO_BATCHES[::-1]
    )
    hours = [
        (date(2025, 3, 8), 23, [1, 0], [1]),
        (date(2025, 3, 9), 2, [2, 1], [2, 3, 6]),
    ]
    expected = [
        (
            day,
            hour,
            cluster_id,
            counts[cluster_id],
            shares(*point_ids)[:, cluster_id].sum(),
        )
        for day, hour, counts, point_ids in hours
        for cluster_id in range(2)
    ]
    assert_same_rows(monitors.read_hourly_sizes(context).collect(), expected)
    excluded_df = spark.read.parquet(context.path("set_aside")).select(
        "point_id", "reason"
    )
    assert sorted(excluded_df.collect()) == [(4, "undated"), (5, "late")]


@pytest.mark.parametrize("deliveries", [MICRO_BATCHES, MICRO_BATCHES[::-1]])
def test_late_point_updates_drift_for_its_event_date(deliver, deliveries):
    job = partial(monitors.track_drift, centers=CENTERS, settings=SETTINGS, max_shift=5)
    expected = []
    for day, point_ids in ((8, [1, 5]), (9, [2, 3, 6])):
        for cluster_id, weights in enumerate(shares(*point_ids).T ** 2):
            shift = abs(
                np.average(values(*point_ids), weights=weights) - CENTERS[cluster_id][0]
            )
            expected.append(
                (date(2025, 3, day), cluster_id, weights.sum(), shift, shift > 5)
            )
    assert any(row[-1] for row in expected)
    assert_same_rows(monitors.read_drift(deliver(job, deliveries)).collect(), expected)


def test_late_point_is_counted_without_overwriting_newer_source_state(deliver):
    context = deliver(
        partial(monitors.track_sources, centers=CENTERS, settings=SETTINGS)
    )
    expected = [(7, 4, 6, 0, shares(6).max(), 2)]
    assert_same_rows(monitors.read_source_states(context).collect(), expected)


@pytest.mark.parametrize(
    "deliveries", [MICRO_BATCHES, MICRO_BATCHES[::-1], INTERLEAVED_BATCHES]
)
def test_daily_online_updates_are_independent_of_batching_and_order(
    deliver, deliveries
):
    context = deliver(
        partial(online.learn_centers, start=CENTERS, settings=SETTINGS), deliveries
    )
    centers, totals, weights, expected = np.ravel(CENTERS), 0, 0, []
    for day, point_ids in ((8, [1]), (9, [2, 3, 4, 6]), (10, [5])):
        point_weights = shares(*point_ids, centers=centers[:, None]) ** 2
        totals, weights = totals / 2 + values(
            *point_ids
        ) @ point_weights, weights / 2 + point_weights.sum(axis=0)
        centers = np.where(
            abs(totals / weights - centers) > 0.49, totals / weights, centers
        )
        expected += [(date(2025, 3, day), j, centers[j], weights[j]) for j in range(2)]
    assert_same_rows(online.read_models(context).collect(), expected)


def test_landing_files_are_written_to_cluster_partitions_exactly_once(
    spark, tmp_path, out_dir
):
    context = StreamContext(spark, out_dir)
    centers = [[0, 0], [10, 10], [0, 0]]
    # Synthetic test data; "1,?" is intentionally malformed.
    initial_files = {"a.csv": ["x,y", "0,2", "10,10"], "b.csv": ["1,?", "2,0"]}
    for new_files in (initial_files, {"c.csv": ["10,12", "12,10"]}):
        delete_checkpoint_commit(context, 1)
        landing_dir = write_files(tmp_path / "landing", new_files)
        lines_df = files.watch_lines(spark, landing_dir, max_files_per_batch=1)
        await_all(files.cluster_landing_files(context, lines_df, centers))

    first_cluster_lines = sorted(
        read_output_lines(context.path("clusters/cluster_id=0"))
    )
    assert first_cluster_lines == ["0.0,0.0", "0.0,2.0", "2.0,0.0"]
    weights = brute_force.memberships(TWO_BLOBS, centers, m=10).T ** 10
    expected = [
        (cluster_id, size, w.sum(), np.average(TWO_BLOBS, axis=0, weights=w).tolist())
        for cluster_id, (size, w) in enumerate(zip([3, 3, 0], weights))
    ]
    assert_same_rows(files.read_running_clusters(context).collect(), expected)
    quarantine_df = spark.read.parquet(context.path("quarantine")).drop("batch")
    assert quarantine_df.collect() == [("b.csv", "1,?", "bad_token")]
