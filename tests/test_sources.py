"""Tests for file formats and table storage. The malformed lines are synthetic."""

import re

import numpy as np
import pytest

from tallygrad.cli import main
from tallygrad.errors import MalformedInputError, OutputExistsError, SparseIdsError
from tallygrad.jobs import ingest
from tallygrad.sources import dense_csv
from tallygrad.sources.archive import restore_files
from tallygrad.sources.count_files import read_count_files
from tallygrad.sources.filesystem import publish_table
from tallygrad.sources.lines import read_lines, read_numbered_lines
from tallygrad.sources.snapshots import SnapshotStore, fingerprint, read_model
from tests.helpers import (
    SimulatedCrash,
    all_lines,
    assert_same_rows,
    read_part_lines,
    collect_rows,
    session_settings,
    write_files,
)

VECTOR_SCHEMA = "id long, vec array<double>"
VECTORS = [
    (-1, [7.0, 7.0]),
    (0, [8.0, 8.0]),
    (1, [1.3, 0.1]),
    (3, [-1e-300, 2 / 3]),
    (5, [5e-324, 1.7976931348623157e308]),
]
DENSE_MATRIX = [
    [1.3, 0.1],
    [0, 0],
    [-1e-300, 2 / 3],
    [0, 0],
    [5e-324, 1.7976931348623157e308],
]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    files = {
        "big.txt": [f"line {n}" * (n % 4) for n in range(900)],
        "sub folder/big.txt": ["a", "", "b"],
        "1+1 100%.txt": ["c"],
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines_df = read_numbered_lines(spark, write_files(tmp_path / "in put", files))
    assert_same_rows(
        lines_df,
        [
            (name, n, line)
            for name, lines in files.items()
            for n, line in enumerate(lines, 1)
        ],
    )


def test_read_lines_includes_file_name_and_batch_number(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"batch_no=3/a.txt": ["x"], "b.txt": ["y"], "_SUCCESS": []}
    )
    assert_same_rows(
        read_lines(spark, input_dir),
        [("batch_no=3/a.txt", 3, "x"), ("b.txt", None, "y")],
    )
    assert collect_rows(read_lines(spark, f"file://{input_dir}/b.txt")) == [
        ("b.txt", None, "y")
    ]


@pytest.mark.parametrize(
    "load, good", [(ingest.load_documents, "A\tb"), (ingest.load_ratings, "1,2,3")]
)
def test_load_quarantines_malformed_lines_or_raises_in_strict_mode(
    spark, tmp_path, load, good
):
    input_dir = write_files(tmp_path / "in", {"a": [good], "b": [good, "broken", ""]})
    output_dir = tmp_path / "out"
    with pytest.raises(MalformedInputError, match=r"b, line 2: \w+: 'broken'"):
        load(spark, input_dir, output_dir, strict=True)
    assert not output_dir.exists()

    loaded = load(spark, input_dir, output_dir)
    assert_same_rows(loaded.table.select("file_name", "line_no"), [("a", 1), ("b", 1)])
    assert_same_rows(
        spark.read.parquet(str(output_dir / "quarantine")).drop("reason"),
        [("b", 2, "broken"), ("b", 3, "")],
    )
    with pytest.raises(OutputExistsError):
        load(spark, input_dir, output_dir)


def test_w_export_writes_one_line_per_id_across_part_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dense_csv, "_MAX_FILE_NUMBERS", 4)
    export = dense_csv.write_vectors_as_rows(
        spark.createDataFrame(VECTORS, VECTOR_SCHEMA), 2, tmp_path / "w"
    )
    assert (export.n_ids, export.n_left_out, len(read_part_lines(tmp_path / "w"))) == (
        5,
        2,
        3,
    )
    assert all(
        re.fullmatch(r"(-?\d\.\d{18}e[+-]\d{2,3},?){2}", line)
        for line in all_lines(tmp_path / "w")
    )
    assert np.loadtxt(all_lines(tmp_path / "w"), delimiter=",").tolist() == DENSE_MATRIX
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "w" / dense_csv.EXCLUDED_IDS_TABLE)),
        [(-1,), (0,)],
    )
    expected = [
        (i + 1, j + 1, float(value)) for (i, j), value in np.ndenumerate(DENSE_MATRIX)
    ]
    assert_same_rows(
        dense_csv.read_matrix(spark, tmp_path / "w"), expected, tolerance=0
    )


def test_h_export_writes_one_column_per_id(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dense_csv, "_PIECE_FIELDS", 2)
    dense_csv.write_vectors_as_columns(
        spark.createDataFrame(VECTORS, VECTOR_SCHEMA), 2, tmp_path / "h"
    )
    assert (
        np.loadtxt(all_lines(tmp_path / "h"), delimiter=",").T.tolist() == DENSE_MATRIX
    )


def test_h_export_writes_one_line_per_factor_with_millions_of_ids(spark, tmp_path):
    vectors_df = spark.range(1, 2_100_002, 50).selectExpr(
        "id", "array(double(id), 0.5D) AS vec"
    )
    dense_csv.write_vectors_as_columns(vectors_df, 2, tmp_path / "h ü")
    lines = [line.split(",") for line in all_lines(tmp_path / "h ü")]
    assert [(len(fields), float(fields[-1])) for fields in lines] == [
        (2_100_001, 2_100_001),
        (2_100_001, 0.5),
    ]
    assert list(map(float, lines[0][::50])) == list(range(1, 2_100_002, 50))


@pytest.mark.parametrize("n_fields, ending", [(1, "\n"), (2, "\r\n"), (40, "\n")])
def test_read_wide_matrix_handles_multiple_input_splits(
    spark, tmp_path, n_fields, ending
):
    matrix = np.arange(6.0 * n_fields).reshape(6, -1)
    for name, rows in (("a", matrix[:3]), ("b", matrix[3:4])):
        np.savetxt(tmp_path / name, rows, delimiter=",", newline=ending)
    (tmp_path / "c").write_text(
        "\n".join(",".join(map(str, row)) for row in matrix[4:])
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        entries_df = dense_csv.read_wide_matrix(spark, tmp_path)
    assert_same_rows(
        entries_df,
        [(i + 1, j + 1, float(value)) for (i, j), value in np.ndenumerate(matrix)],
        tolerance=0,
    )


def test_read_wide_matrix_rejects_ragged_rows(spark, tmp_path):
    with pytest.raises(MalformedInputError, match="differ"):
        dense_csv.read_wide_matrix(
            spark, write_files(tmp_path, {"h": ["1,2,3", "4,5"]})
        )


@pytest.mark.parametrize("n_parts", ["1", "4"])
def test_restore_files_preserves_byte_order_marks_and_file_names(
    spark, like_large_data, n_parts
):
    file_names = ["", "__HIVE_DEFAULT_PARTITION__", "2024/a", "2024/b"]
    lines = [
        (name, n, "\N{BYTE ORDER MARK}1,2,3")
        for name in file_names
        for n in range(1, 13 if name else 30)
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": n_parts}):
        restored_dir = restore_files(
            spark.createDataFrame(
                lines, "file_name string, line_id long, raw_line string"
            )
        )
    assert_same_rows(read_numbered_lines(spark, restored_dir), lines)
    assert {
        row.run_name for row in read_count_files(spark, restored_dir).collect()
    } == set(file_names)


@pytest.mark.parametrize(
    "write", [dense_csv.write_vectors_as_rows, dense_csv.write_vectors_as_columns]
)
def test_dense_export_rejects_sparse_ids(spark, tmp_path, write):
    with pytest.raises(SparseIdsError, match="too sparse"):
        write(
            spark.createDataFrame([(10**12, [1.0])], VECTOR_SCHEMA), 1, tmp_path / "out"
        )
    assert not list(tmp_path.iterdir())


def test_failed_publish_leaves_no_partial_table(spark, tmp_path):
    with pytest.raises(Exception, match="made to fail"):
        publish_table(
            spark.range(8).selectExpr(
                "if(id = 7, raise_error('made to fail'), id) AS id"
            ),
            tmp_path / "table",
        )
    assert not (tmp_path / "table").exists()
    assert publish_table(spark.range(8), tmp_path / "table").count() == 8


def test_snapshot_store_commits_only_validated_versions_and_prunes_only_its_own(
    spark, tmp_path
):
    def fail_validation(_):
        raise SimulatedCrash

    SnapshotStore(spark, tmp_path).commit({"numbers": spark.range(1)}, {"size": 1})
    store = SnapshotStore(spark, tmp_path, keep=1)
    for size in (2, 3):
        store.commit({"numbers": spark.range(size)}, {"size": size})
    with pytest.raises(SimulatedCrash):
        store.commit({"numbers": spark.range(4)}, {"size": 4}, fail_validation)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "version=0",
        "version=2",
    ]
    assert (store.latest().facts, read_model(spark, tmp_path, "numbers").count()) == (
        {"size": 3},
        3,
    )


def test_versions_of_earlier_runs_are_listed_for_cleanup(spark, tmp_path, capsys):
    for _ in range(4):
        SnapshotStore(spark, tmp_path).commit({}, {"base": 1})
    assert main(["old-versions", str(tmp_path), "--keep", "1"]) == 0
    assert capsys.readouterr().out.split() == [
        f"{tmp_path}/version=0",
        f"{tmp_path}/version=2",
    ]


def test_fingerprint_depends_on_rows_not_partitioning(spark):
    assert (
        fingerprint(spark.range(9))
        == fingerprint(spark.range(9).repartition(5))
        != fingerprint(spark.range(1, 10))
    )
