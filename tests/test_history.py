"""Tests for reading CSV exports. The malformed lines are synthetic."""

import pytest

from tests.comparison import assert_same_rows
from tests.made_up import make_csv_line, make_csv_export, make_df
from tillwatch.operators.csv_cells import find_parse_errors
from tillwatch.sources.history import (
    HEADER,
    filter_data_lines,
    read_history,
    write_history_files,
)

LONG_NAME = 'a,"b" ' * 5000
VALID_LINES = {
    make_csv_line(step='"7"', amount=" 1.5E2 ", nameorig=" padded "): (
        7,
        150.0,
        " padded ",
    ),
    make_csv_line(step=None, amount='""', nameorig='""'): (None, None, None),
    make_csv_line(nameorig='"' + LONG_NAME.replace('"', '""') + '"'): (
        3,
        10.0,
        LONG_NAME,
    ),
    make_csv_line(nameorig='"ends in \\"'): (3, 10.0, "ends in \\"),
    make_csv_line(nameorig='say "hi"'): (3, 10.0, 'say "hi"'),
}
INVALID_LINES = {
    make_csv_line(isflaggedfraud='"0'): "line",
    make_csv_line(nameorig='"open'): "line",
    make_csv_line(nameorig='"a"b'): "line",
    make_csv_line() + ",": "line",
    "  ": "line",
    make_csv_line(step="1.0"): "step",
    make_csv_line(isfraud=2**31): "isfraud",
    make_csv_line(amount="NaN"): "amount",
    make_csv_line(amount="1d"): "amount",
}


def test_valid_lines_are_parsed_and_invalid_lines_are_reported(spark, tmp_path):
    lines_df = make_df(
        spark,
        "history_lines",
        make_csv_export("x.csv", [*INVALID_LINES, "", *VALID_LINES]),
    )
    payments_df = read_history(
        spark, write_history_files(lines_df, tmp_path / "files", lines_per_part=4)
    )
    assert_same_rows(
        payments_df.select("step", "amount", "nameorig"), list(VALID_LINES.values())
    )
    errors_df = find_parse_errors(filter_data_lines(lines_df))
    assert_same_rows(
        errors_df.select("line_no", "field"),
        list(enumerate(INVALID_LINES.values(), start=2)),
    )


def test_reads_first_location_containing_csv_files(spark, tmp_path):
    files = {
        "first/x.csv.tmp": 1,
        "second/a b+%.csv": 2,
        "second/c.csv": 3,
        "second/notes.txt": 4,
        "third/d.csv": 5,
    }
    for name, step in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(
            f"{HEADER}\r\n{make_csv_line(step=step)}\r\n".encode()
        )
    payments_df = read_history(
        spark, [tmp_path / name for name in ("absent", "first", "second", "third")]
    )
    assert_same_rows(
        payments_df.select("file_name", "step", "isflaggedfraud"),
        [("a b+%.csv", 2, 0), ("c.csv", 3, 0)],
    )


@pytest.mark.parametrize(
    ("primary", "expected"), [("x.csv.tmp", 1), ("only a header.csv", 0)]
)
def test_fallback_is_used_only_when_primary_export_is_missing(
    spark, tmp_path, primary, expected
):
    lines_df = make_df(
        spark,
        "history_lines",
        [
            *make_csv_export(primary, []),
            *make_csv_export("y.csv", [make_csv_line()], "fallback"),
        ],
    )
    assert (
        read_history(spark, write_history_files(lines_df, tmp_path / "files")).count()
        == expected
    )
    assert filter_data_lines(lines_df).count() == expected


def test_missing_history_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_history(spark, [tmp_path])
    with pytest.raises(FileNotFoundError):
        filter_data_lines(
            make_df(
                spark, "history_lines", make_csv_export("x.csv.tmp", [make_csv_line()])
            )
        )
