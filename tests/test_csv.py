"""Tests that CSV releases round-trip and malformed export records are quarantined. All malformed text is synthetic."""

import csv
import io
import random

import pytest

from afterclick.cli import main
from afterclick.jobs import exchange
from afterclick.jobs.inputs import labelled_paths
from afterclick.plans.accuracy import EVALUATE_CLASSIFIERS_SQL
from afterclick.sources import csv_records
from afterclick.sources.csv_files import parse_lines, restore_files, scan_csv, write_csv
from afterclick.sources.schemas import (
    EXPORTED_POSTS,
    EXPORTED_SHARES,
    SHARE_LINES,
    SYNTH_POSTS,
    SYNTH_SHARES,
    Layout,
    SchemaError,
)
from afterclick.sources.tables import create_local_table
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql
from tests.datasets import POST_HEADER, SHARE_HEADER

TEXTS = Layout("texts", {"first": "string", "id": "bigint", "last": "string"})


def write_csv_export(base_dir, shares_csv, posts_csv):
    for table_name, text in (("shares", shares_csv), ("posts", posts_csv)):
        (base_dir / table_name).mkdir()
        (base_dir / table_name / "a.csv").write_bytes(text.encode())
    return f"{base_dir}/shares", f"{base_dir}/posts", f"{base_dir}/out"


def test_arbitrary_text_round_trips_through_csv(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\0",
        "﻿",
        " ",
        "a",
        "é",
        "🌍",
        "null",
        "'",
    ]
    texts = [
        None,
        "",
        '""',
        "\\N",
        *fragments,
        *("".join(rng.choices(fragments, k=rng.randint(2, 5))) for _ in range(3_000)),
    ]
    rows = [
        (text, row_id, text) for row_id, text in enumerate([*texts, "long " * 50_000])
    ] + [(None, None, None)]
    write_csv(create_local_table(spark, rows, TEXTS.ddl), f"{tmp_path}/texts")
    assert_same_rows(scan_csv(spark, f"{tmp_path}/texts", TEXTS), rows)


def test_single_file_release_is_sorted_and_excludes_user_ids(
    spark, awkward_dir, tmp_path
):
    exchange.publish_dataset(
        spark, *labelled_paths(awkward_dir), str(tmp_path), single_file=True
    )
    for table_name, timestamp_col in (
        ("shares", "unix_tstamp"),
        ("posts", "t_unix_tstamp"),
    ):
        (file,) = (tmp_path / table_name).glob("*.csv")
        assert "robot" not in file.read_text() and "userid" not in file.read_text()
        with file.open(newline="") as lines:
            timestamps = [
                int(record[timestamp_col])
                for record in csv.DictReader(lines)
                if record[timestamp_col]
            ]
        assert len(timestamps) > 300 and timestamps == sorted(timestamps)


def test_release_accuracy_matches_source_dataset(spark, awkward_dir, tmp_path):
    exchange.publish_dataset(spark, *labelled_paths(awkward_dir), str(tmp_path))
    metrics_df = exchange.evaluate_release(spark, str(tmp_path))
    assert_matches_sql(
        metrics_df.drop("fp", "tn"), awkward_dir, EVALUATE_CLASSIFIERS_SQL
    )


def test_checksum_detects_small_differences(spark):
    def make_df(*rows):
        return create_local_table(spark, rows, TEXTS.ddl)

    row = ("a", 1, None)
    assert exchange.checksums_match(
        make_df(row, ("b", 2, "")), make_df(("b", 2, ""), row)
    )
    for other_df in (
        make_df(("a", 1, "")),
        make_df((None, 1, "a")),
        make_df(row, row),
        make_df(),
    ):
        assert not exchange.checksums_match(make_df(row), other_df)


def test_quarantines_malformed_lines_with_line_numbers_across_file_splits(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    lines = [
        SHARE_HEADER,
        *(f"{rn},5,1,u,Ede" for rn in range(200)),
        "",
        "1,2",
        "x,5,1,u,Ede",
    ]
    shares_dir, posts_dir, output_dir = write_csv_export(
        tmp_path, "\r\n".join(lines), POST_HEADER
    )

    shares_df, posts_df = exchange.load_exports(
        spark, shares_dir, posts_dir, output_dir
    )

    assert_same_rows(
        shares_df.select("rn", "line_no"), [(rn, rn + 2) for rn in range(200)]
    )
    assert posts_df.collect() == []
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine/shares").filter(
        "file_name LIKE '%/shares/a.csv'"
    )
    expected = [(202, "", "blank"), (203, "1,2", "shape"), (204, lines[-1], "type")]
    assert_same_rows(quarantine_df.drop("file_name"), expected)


def test_rejects_mismatched_header(spark, tmp_path):
    with pytest.raises(SchemaError, match=r"posts/a\.csv: the header is"):
        exchange.evaluate_exports(
            spark, *write_csv_export(tmp_path, SHARE_HEADER, SHARE_HEADER)
        )


def test_restores_large_archived_file_as_parts_with_headers(spark, tmp_path):
    lines = [
        (line_no, "a.csv", line_no, f"line {line_no}") for line_no in range(25, 0, -1)
    ]
    restore_files(
        create_local_table(spark, lines, SHARE_LINES.ddl),
        f"{tmp_path}/files",
        records_per_file=10,
    )
    parts = [
        file.read_text().splitlines()
        for file in sorted(tmp_path.glob("files/*a.csv/*/part-*"))
    ]
    assert [part[0] for part in parts] == ["line 1"] * 3
    assert [line for part in parts for line in part[1:]] == [
        f"line {line_no}" for line_no in range(2, 26)
    ]


def format_csv(header, rows, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([header, *rows])
    return buffer.getvalue()


@pytest.mark.parametrize("by_name", [False, True])
def test_standard_csv_accuracy_matches_source_dataset(
    spark, sample_dir, tmp_path, by_name
):
    csv_texts = []
    for source_schema, export_schema in (
        (SYNTH_SHARES, EXPORTED_SHARES),
        (SYNTH_POSTS, EXPORTED_POSTS),
    ):
        columns = sorted(source_schema.columns) if by_name else export_schema.columns
        csv_texts.append(
            format_csv(
                columns,
                run_sql(
                    sample_dir, f"SELECT {', '.join(columns)} FROM {source_schema.name}"
                ),
            )
        )
    assert (
        main(
            [
                "evaluate-csv",
                *write_csv_export(tmp_path, *csv_texts),
                *["--by-name"] * by_name,
            ]
        )
        == 0
    )

    # An empty city, which matches every location, is read back as null.
    normalized_shares_sql = "SELECT * REPLACE (nullif(synth_geo_city, '') AS synth_geo_city) FROM main.synth_shares"
    expected_sql = f"WITH synth_shares AS ({normalized_shares_sql}) SELECT * FROM ({EVALUATE_CLASSIFIERS_SQL})"
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out/metrics").drop("fp", "tn"),
        sample_dir,
        expected_sql,
    )
    assert spark.read.parquet(f"{tmp_path}/out/quarantine/posts").isEmpty()


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_parses_quoted_multiline_records_across_split_boundaries(
    spark, tmp_path, configure, monkeypatch, quoting
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    monkeypatch.setattr(csv_records, "LINES_PER_WINDOW", 7)
    monkeypatch.setattr(csv_records, "MOST_BROADCAST_LINES", 100)
    rng = random.Random(4)
    fragments = [",", '"', "\n", "\n", "\r\n", "\r", "a", "\\", "a,1,b\n"]
    rows = [
        (*("".join(rng.choices(fragments, k=rng.randint(1, 4))) for _ in "ab"), row_id)
        for row_id in range(1_500)
    ]
    (tmp_path / "a.csv").write_bytes(
        format_csv(["first", "last", "id"], rows, quoting=quoting).encode()
    )
    parsed_df = parse_lines(
        csv_records.read_records(spark, str(tmp_path)), TEXTS, by_name=True
    )
    assert_same_rows(parsed_df.select("first", "last", "id"), rows)


def test_resolves_ambiguous_quotes_from_start_of_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("only\n" + '"\n"\n' * 3)
    records_df = csv_records.read_records(spark, str(tmp_path)).select(
        "line_no", "raw_line"
    )
    assert_same_rows(records_df, [(1, "only"), (2, '"\n"'), (4, '"\n"'), (6, '"\n"')])


def test_unterminated_quote_quarantines_only_its_own_line(spark, tmp_path):
    lines = [
        SHARE_HEADER,
        '1,5,1,u,"cut',
        "2,5,1,u,Ede",
        '3,5,1,u,"two',
        'lines"',
        '4,5,1,"cut',
        "5,5,1,u,",
        '6,5,"',
    ]
    shares_df, _ = exchange.load_exports(
        spark, *write_csv_export(tmp_path, "\n".join(lines), POST_HEADER)
    )
    assert_same_rows(
        shares_df.select("rn", "synth_geo_city"),
        [(2, "Ede"), (3, "two\nlines"), (5, None)],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine/shares").select(
        "line_no", "status"
    )
    assert_same_rows(quarantine_df, [(2, "shape"), (6, "shape"), (8, "shape")])


def test_unlabelled_import_can_be_linked(spark, tmp_path):
    posts_csv = (
        "t_synth_location,note,t_synth_page_url,t_unix_tstamp,t_synth_browser_category\n"
        + "Ede,x,u,9,1\n" * 2
    )
    dirs = write_csv_export(tmp_path, f"{SHARE_HEADER}\n1,5,1,u,Ede", posts_csv)
    assert main(["import-csv", *dirs]) == 0
    assert main(["resolve", *labelled_paths(dirs[2]), dirs[2]]) == 0
    assert_same_rows(
        spark.read.parquet(f"{dirs[2]}/matches").select("rn", "post_id"),
        [(1, 1), (1, 2)],
    )
    assert_same_rows(
        spark.read.parquet(f"{dirs[2]}/kept").select("rn", "post_id"), [(1, 1)]
    )


@pytest.mark.parametrize(
    ("header", "problem"),
    [(SHARE_HEADER[3:], "lacks rn"), (f"rn,{SHARE_HEADER}", "repeats rn")],
)
def test_import_rejects_missing_or_duplicate_header_columns_before_writing(
    spark, tmp_path, header, problem
):
    with pytest.raises(SchemaError, match=rf"shares/a\.csv: the header {problem}"):
        exchange.import_dataset(spark, *write_csv_export(tmp_path, header, POST_HEADER))
    assert not (tmp_path / "out").exists()
