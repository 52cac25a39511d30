import gzip
import math

import numpy as np
import pytest

from penumbra.centers import build_center_sets_table, center_table
from penumbra.functions import text
from penumbra.runtime.frames import create_small_dataframe
from penumbra.sinks.text import write_centers, write_clusters, write_memberships
from penumbra.sources import text as source
from tests.samples import read_output_lines, create_points_df, write_files

# Synthetic input lines, many of them intentionally malformed.
LINE_PARSING_CASES = [
    ("1.5,-2,1e3", ",", [1.5, -2, 1000]),
    ("1, 2 ,+3", ",", [1, 2, 3]),
    ("1d,2.5f,0x1p3,15.,.5", ",", [1, 2.5, 8, 15, 0.5]),
    (",1,,3", ",", [0, 1, 0, 3]),
    ("1,2,1,,", ",", [1, 2, 1]),
    (",,,", ",", []),
    ("", ",", [0]),
    ("abc,Mr.,7,NaN,Infinity,inf", ",", [0, 0, 7, 0, 0, 0]),
    ("-Infinity,1e999, +Infinity", ",", [-math.inf, math.inf, math.inf]),
    ('x1,N/A, ,"1",1_000,-inf, nan,na..,１２,7.5\xa0,défaut, abc', ",", [None] * 12),
    ("1  2", " ", [1, 0, 2]),
    (" 1   2 ", " +", [0, 1, 2]),
    ("1$$$2", r"\$\$\$", [1, 2]),
    ("1$$$2", "$$$", [None]),
]


def test_parses_lines_with_per_row_separator(spark):
    rows = [case[:2] for case in LINE_PARSING_CASES]
    lines_df = create_small_dataframe(spark, rows, "line_text string, sep string")
    parsed_df = source.with_features(lines_df, lines_df.sep).select(
        "line_text", "sep", "features"
    )
    assert [tuple(row) for row in parsed_df.collect()] == LINE_PARSING_CASES


def test_format_vector_uses_java_double_format(spark):
    vectors = [
        [1, 1e7, 1e-4, 0.001, -2.5],
        [math.nan, -math.inf, -0.0],
        [1, None],
        [],
        None,
    ]
    lines = (
        create_points_df(spark, vectors)
        .select(text.format_vector("features"))
        .collect()
    )
    expected = ["1.0,1.0E7,1.0E-4,0.001,-2.5", "NaN,-Infinity,-0.0", None, None, None]
    assert [line for (line,) in lines] == expected


def test_formatted_vectors_round_trip_exactly(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(200, 5)) * 10.0 ** rng.integers(-300, 300, size=(200, 5))
    formatted_col = text.format_vector("features").alias("line_text")
    parsed_df = source.with_features(
        create_points_df(spark, vectors).select(formatted_col)
    )
    assert [row.features for row in parsed_df.collect()] == vectors.tolist()


def test_read_points_returns_unique_ids_and_decoded_file_names(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a b+c%.csv": ["1,2", "1,2"], "d+e.csv": ["x,4"]}
    )
    rows = source.read_points(spark, input_dir).collect()
    assert len({row.point_id for row in rows}) == 3
    expected = [("a b+c%.csv", [1, 2]), ("a b+c%.csv", [1, 2]), ("d+e.csv", [0, 4])]
    assert sorted((row.file_name, row.features) for row in rows) == expected


def test_file_name_is_read_from_partition_directory(spark, out_dir):
    lines_df = create_small_dataframe(
        spark, [("007", "1"), ("007", "2")], "file_name string, value string"
    )
    lines_df.write.partitionBy("file_name").text(out_dir)
    files = source.TextFiles(spark, out_dir)
    [file_info] = files.listing().collect()
    assert (source.file_name_from_path(file_info.source), file_info.bytes) == ("007", 4)
    assert [row.file_name for row in files.lines([file_info.source]).collect()] == [
        "007"
    ] * 2


def test_opens_only_requested_files(spark, tmp_path):
    # The synthetic gzip file is intentionally corrupt, so opening it would fail.
    input_dir = write_files(
        tmp_path / "in", {"a b%.csv": ["1"], "broken.gz": ["not compressed"]}
    )
    files = source.TextFiles(spark, input_dir)
    requested_path = min(files.listing().collect()).source
    assert source.file_name_from_path(requested_path) == "a b%.csv"
    assert [row.line_text for row in files.lines([requested_path]).collect()] == ["1"]


def test_infer_field_count_avoids_full_scan(spark, tmp_path):
    # The synthetic gzip file is intentionally truncated, so a full scan would fail.
    content = "".join(f"{i},{i * i}\n" for i in range(200_000))
    (tmp_path / "cut.csv.gz").write_bytes(gzip.compress(content.encode())[:-1000])
    assert source.infer_field_count(spark, str(tmp_path)) == 2


def test_infer_field_count_uses_first_non_empty_file(spark, tmp_path):
    files = {"a.csv": [], "b [1]*.csv": ["1;2;3;;", "1"], "c.csv": ["1;2"] * 500}
    assert (
        source.infer_field_count(spark, write_files(tmp_path / "in", files), ";") == 3
    )


def test_centers_round_trip_preserves_values_and_order(spark, out_dir):
    centers = np.random.default_rng(2).normal(size=(300, 3))
    centers[7] = centers[3]
    write_centers(center_table(spark, centers).repartition(5), out_dir)
    assert np.array_equal(source.read_centers(spark, out_dir), centers)


def test_writes_one_sorted_file_per_center_set(spark, out_dir):
    center_sets = {name: np.arange(40.0).reshape(-1, 1) for name in ("", "01", "a/b")}
    write_centers(build_center_sets_table(spark, center_sets).repartition(7), out_dir)
    expected = [
        (name, cluster_id, f"{cluster_id}.0")
        for name in center_sets
        for cluster_id in range(40)
    ]
    assert sorted(source.read_center_lines(spark, out_dir).collect()) == expected


@pytest.mark.parametrize(
    "lines", [["size,price", "1,2"], ["1,2", "3"], ["1,-Infinity"], []]
)
def test_rejects_invalid_centers_file(spark, tmp_path, lines):
    with pytest.raises(ValueError, match="center"):
        source.read_centers(spark, write_files(tmp_path / "in", {"centers.txt": lines}))


def test_memberships_are_written_in_brackets(spark, out_dir):
    memberships_df = create_small_dataframe(
        spark, [([0.25, 0.75],), ([1e-5, 0.99999],)], "memberships array<double>"
    )
    write_memberships(memberships_df, out_dir)
    assert read_output_lines(out_dir) == ["[0.25, 0.75]", "[1.0E-5, 0.99999]"]
    assert sorted(source.read_memberships(spark, out_dir).collect()) == sorted(
        memberships_df.collect()
    )


def test_write_clusters_partitions_by_cluster_id(spark, out_dir):
    labeled_df = create_points_df(
        spark, [[1, 2], [3, 4], [1, 2]], cluster_id=("int", [0, 2, 0])
    )
    write_clusters(labeled_df, out_dir)
    partitions = [
        read_output_lines(f"{out_dir}/cluster_id={cluster_id}")
        for cluster_id in range(3)
    ]
    assert partitions == [["1.0,2.0", "1.0,2.0"], [], ["3.0,4.0"]]


@pytest.mark.parametrize("write", [write_memberships, write_centers, write_clusters])
def test_writers_reject_existing_output_directory(spark, tmp_path, write):
    with pytest.raises(FileExistsError):
        write(spark.range(1), str(tmp_path))
