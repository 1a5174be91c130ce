"""Tests for CSV round trips and both raw file readers. Malformed files are synthetic."""

import csv
import gzip
import io
import random
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import substring_index

from barbwatch.errors import OutputExists
from barbwatch.plans import cleaned_folders, export, preprocess
from barbwatch.sources import csv_archive, schemas
from tests.comparison import collect_sorted_rows
from tests.made_up import (
    EDGE_CASE_TEXTS,
    make_comment,
    make_csv_text,
    make_dataframe,
    write_rows,
)

VALUES = [text for text in EDGE_CASE_TEXTS if text]


def reference_parse_csv(content: str) -> tuple[str, list[str]]:
    """Validate a raw file with a state machine and return its status and non-empty values."""
    header, newline, data = content.partition("\n")
    if header != "body" and not (newline and header == "body\r"):
        return "bad_header", []
    transitions = {
        "start": {'"': "quoted", "\n": "start", "\r": "return", ",": None, "": "bare"},
        "bare": {'"': None, "\n": "start", "\r": "return", ",": None, "": "bare"},
        "quoted": {'"': "closed", "": "quoted"},
        "closed": {'"': "quoted", "\n": "start", "\r": "return", "": None},
        "return": {"\n": "start", "": None},
        None: {"": None},
    }
    state = "start"
    for character in data:
        state = transitions[state].get(character, transitions[state][""])
    if state not in ("start", "bare", "closed"):
        return "malformed", []
    return "ok", [
        row[0] for row in csv.reader(io.StringIO(data, newline="")) if row and row[0]
    ]


def make_random_files(count: int) -> list[str]:
    rng, files = random.Random(3), []
    for _ in range(count):
        values = [
            "".join(rng.choices('ab ,"\r\n\\é', k=rng.randrange(7))) for _ in range(9)
        ]
        content = make_csv_text("body", values, rng.choice(["\n", "\r\n"]))
        if rng.random() < 0.6:
            pos = rng.randrange(len(content) - 1)
            content = (
                content[:pos]
                + rng.choice(['"', ",", "\r", "\n", ""])
                + content[pos + 1 :]
            )
        files.append(content)
    return [*files, "", "body", "body\nend", make_csv_text("body", VALUES, "\r\n")]


def expected_values_and_rejections(contents: list[str]) -> tuple[list, list]:
    parsed = [reference_parse_csv(content) for content in contents]
    values = sorted((value,) for _, values in parsed for value in values)
    return values, [
        (file_id, status)
        for file_id, (status, _) in enumerate(parsed)
        if status != "ok"
    ]


def test_archive_reader_matches_reference_parser(spark):
    contents = [*make_random_files(1_500), "body\r", "body\nend\r"]
    files_df = make_dataframe(
        spark, [(n, "f", c) for n, c in enumerate(contents)], schemas.SAMPLE_FILES
    )
    expected_values, expected_rejections = expected_values_and_rejections(contents)
    result = csv_archive.unpack_raw_files(files_df)
    assert collect_sorted_rows(result.values, "body") == expected_values
    assert (
        collect_sorted_rows(result.rejected, "file_id", "status") == expected_rejections
    )


def test_sample_export_writes_standard_csv_and_overwrites_output(spark, tmp_path):
    rows = [
        make_comment(record_id, body)
        for record_id, body in enumerate([*EDGE_CASE_TEXTS, "beyond"])
    ]
    raw_path = write_rows(tmp_path / "raw", rows, schemas.RAW_COMMENTS)
    output_dir = tmp_path / "sample"
    export.export_sample(spark, raw_path, str(output_dir), limit=None)
    export.export_sample(spark, raw_path, str(output_dir), limit=len(EDGE_CASE_TEXTS))
    (part_file,) = output_dir.glob("*.csv")
    assert reference_parse_csv(part_file.read_bytes().decode()) == ("ok", VALUES)
    with part_file.open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [
            ["body"],
            [""],
            *([value] for value in VALUES),
        ]


def test_validation_quarantines_invalid_files(spark, awkward_dir, tmp_path):
    archive_path = f"{awkward_dir}/sample_files.parquet"
    report_df = preprocess.validate_archive(spark, archive_path, str(tmp_path))
    quarantined = collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "file_id", "status"
    )
    assert quarantined == collect_sorted_rows(
        report_df.filter("status <> 'ok'"), "file_id", "status"
    )
    assert {status for _, status in quarantined} == {
        "unreadable",
        "bad_header",
        "malformed",
    }
    assert ("<html>Busy</html>\n",) in collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "content"
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_archived_cleaned_files_match_extracted_folders(
    spark, request, tmp_path, tables
):
    archive_path = f"{request.getfixturevalue(tables)}/cleaned_files.parquet"
    folder_glob = f"{tmp_path}/*"
    for file in spark.read.parquet(archive_path).collect():
        (tmp_path / file.folder).mkdir(exist_ok=True)
        (tmp_path / file.folder / file.file_name).write_bytes(file.content.encode())
    folder_name = substring_index("folder", "/", -1)
    lines_df = cleaned_folders.scan_lines(spark, folder_glob).withColumn(
        "folder", folder_name
    )
    archived_lines_df = cleaned_folders.scan_lines(spark, archive_path, archived=True)
    assert collect_sorted_rows(lines_df.drop("file_id")) == collect_sorted_rows(
        archived_lines_df.drop("file_id")
    )
    counts_df = cleaned_folders.summarize_folder_labels(spark, folder_glob).withColumn(
        "folder", folder_name
    )
    archived_counts_df = cleaned_folders.summarize_folder_labels(
        spark, archive_path, archived=True
    )
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(archived_counts_df)


def test_preprocess_does_not_overwrite_its_input(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text("body\nHello\n")
    for source in (f"file://{tmp_path}/", f"{tmp_path}/*.csv"):
        with pytest.raises(OutputExists, match="input"):
            preprocess.preprocess(spark, source, str(tmp_path))
    assert (tmp_path / "part-0.csv").exists()
