import os
from datetime import datetime

import pytest

from penumbra import AssignmentTable, Model, NoPointsError, Settings, cluster_table, fit
from penumbra.jobs import snapshots
from penumbra.jobs.snapshots import read_snapshots, summarize_snapshots, write_snapshots
from penumbra.runtime.frames import create_small_dataframe
from penumbra.sources.tables import SCHEMAS
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.samples import INVALID_2D_VECTORS, TWO_BLOBS, create_points_df

INITIAL_CENTERS = [[0, 0], [10, 10]]


@pytest.mark.parametrize("name", ["membership", "cluster_id", "Reason"])
def test_rejects_reserved_column_names(spark, out_dir, name):
    points_df = create_points_df(spark, TWO_BLOBS, **{name: ("string", "abcdef")})
    with pytest.raises(ValueError, match=name):
        cluster_table(points_df, out_dir, INITIAL_CENTERS)
    assert not os.path.exists(out_dir)


def test_every_input_point_is_clustered_or_quarantined(spark, out_dir):
    vectors = TWO_BLOBS + INVALID_2D_VECTORS
    points_df = create_points_df(spark, vectors, note=("string", "abcdefghijklm"))
    model = cluster_table(points_df, out_dir, INITIAL_CENTERS, Settings(2))

    def read_rows(table: str, *columns: str) -> list:
        return sorted(
            spark.read.parquet(f"{out_dir}/{table}").select(*columns).collect()
        )

    assert read_rows("clusters", "note", "cluster_id") == list(
        zip("abcdef", [0, 0, 0, 1, 1, 1])
    )
    assert [
        note for note, reason in read_rows("quarantine", "note", "reason") if reason
    ] == [*"ghijklm"]
    expected_memberships = brute_force.memberships(
        TWO_BLOBS, model.centers, m=2
    ).tolist()
    assert_same_rows(read_rows("memberships", "*"), enumerate(expected_memberships))
    assert read_rows("centers", "*") == list(enumerate(model.centers.tolist()))
    assert read_rows("history", "iteration", "moved") == [
        (0, True),
        (0, True),
        (1, False),
        (1, False),
    ]
    assert Model.load(spark, f"{out_dir}/model.json").converged
    with pytest.raises(FileExistsError):
        cluster_table(points_df, out_dir, INITIAL_CENTERS)


def test_invalid_input_table_writes_no_output(spark, out_dir):
    with pytest.raises(TypeError):
        cluster_table(spark.range(3), out_dir, INITIAL_CENTERS)
    with pytest.raises(NoPointsError):
        cluster_table(
            create_points_df(spark, INVALID_2D_VECTORS), out_dir, INITIAL_CENTERS
        )
    assert not os.path.exists(out_dir)


@pytest.mark.parametrize("m, sizes", [(2, [3, 3, None, None]), (10, [None, None])])
def test_snapshots_have_centers_and_assignments_only_when_centers_move(
    spark, out_dir, monkeypatch, m, sizes
):
    monkeypatch.setattr(snapshots, "PASSES_PER_SCAN", 1)
    points_df = create_points_df(spark, TWO_BLOBS + INVALID_2D_VECTORS)
    write_snapshots(points_df, fit(points_df, INITIAL_CENTERS, Settings(m)), out_dir)
    assert [
        row.n_points for row in sorted(summarize_snapshots(spark, out_dir).collect())
    ] == sizes
    assert read_snapshots(spark, out_dir, "centers").count() == sizes.count(3)
    initial_memberships = spark.read.parquet(
        f"{out_dir}/memberships/iteration=0"
    ).collect()
    assert_same_rows(
        initial_memberships,
        enumerate(brute_force.memberships(TWO_BLOBS, INITIAL_CENTERS, m).tolist()),
    )


CHANGES = [
    (1, 0, datetime(2025, 1, 2), False, [9.0, 9.0]),
    (2, 0, datetime(2025, 1, 1), True, None),
    (3, 1, datetime(2025, 1, 2), True, [1.0, 1.0]),
    (4, 1, datetime(2025, 1, 1), False, [1.0, 1.0]),
    (5, 2, datetime(2025, 1, 1), False, [1.0, 1.0]),
    (6, 2, datetime(2025, 1, 1), False, [1.0]),
    (7, 6, datetime(2025, 1, 1), False, [1.0, 1.0]),
    (8, 50, datetime(2025, 1, 1), True, None),
    (9, 50, datetime(2025, 1, 3), False, [8.0, 8.0]),
    (10, 51, datetime(2025, 1, 1), True, None),
]


@pytest.mark.parametrize(
    "batches",
    [
        pytest.param([CHANGES * 2], id="at once, with copies"),
        pytest.param([CHANGES[::2], CHANGES[1::2], CHANGES[::2]], id="with a replay"),
        pytest.param([CHANGES[1::2], [], CHANGES[::2]], id="in another order"),
    ],
)
def test_merge_applies_latest_change_regardless_of_batching_and_order(
    spark, out_dir, batches
):
    AssignmentTable.create(
        create_points_df(spark, [*TWO_BLOBS, None]), out_dir, INITIAL_CENTERS
    )
    for batch in batches:
        changes_df = create_small_dataframe(spark, batch, SCHEMAS["point_changes"])
        AssignmentTable(spark, out_dir).merge(changes_df)
    rows = AssignmentTable(spark, out_dir).read().drop("membership").collect()
    expected = [
        (0, 1, 1),
        (3, 1, None),
        (4, 1, None),
        (5, 1, None),
        (6, 0, 7),
        (50, 1, 9),
    ]
    assert sorted(rows) == expected
