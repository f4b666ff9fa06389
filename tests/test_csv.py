"""Tests for reading raw exports, writing results, and the two CSV-to-CSV jobs. Malformed lines are synthetic."""

import csv
import gzip
from itertools import groupby, product
from pathlib import Path

import pytest

import footfall
from footfall.cli import main
from footfall.functions.json_fields import extract_json_digits
from footfall.jobs.event_logs import quarantine_lines
from footfall.plans.catalog import query_sql
from footfall.plans.session_tables import OPAQUE_ID
from footfall.plans.sql_parts import (
    BOUNDS,
    EVENT,
    PARSED_LINES,
    gap_labels_sql,
    usable_rows_sql,
)
from footfall.schema import EVENT_COLUMNS
from footfall.sources.csv_events import check_exports
from footfall.sources.csv_exports import export_csv
from footfall.sources.tables import read_table
from tests.builders import events, values
from tests.comparison import assert_matches_sql
from tests.settings import temporary_settings

HEADER = "category,product,userId,eventTime,eventType"


def read_csv_rows(directory: Path) -> list[dict]:
    return [
        row
        for part_file in directory.glob("*.csv")
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


@pytest.fixture
def exports(tmp_path: Path) -> str:
    """Write one user's events at seconds 0, 10, 20 and 1000 across two CSV files with different column orders."""
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "a.csv").write_text(
        f'{HEADER}\nc,"p,1",u,2024-01-01 00:00:00,x\nc,p2,u,2024-01-01 00:16:40,x\n'
    )
    lines = ['2024-01-01 00:00:10,u,x,c,"p,1"', "2024-01-01 00:00:20,u,x,c,p2"]
    (export_dir / "b 100%+é.csv").write_text(
        "\r\n".join(["eventTime,userId,eventType,category,product", *lines])
    )
    return str(export_dir)


def test_columns_are_mapped_from_each_file_header(spark, exports):
    assert values(
        footfall.read_events_csv(spark, exports), "event_time", "file_name", "product"
    ) == [
        (0, "a.csv", "p,1"),
        (10, "b 100%+é.csv", "p,1"),
        (20, "b 100%+é.csv", "p2"),
        (1000, "a.csv", "p2"),
    ]


def test_skips_malformed_lines_and_files(spark, tmp_path):
    valid_line = '""," a\\""b ",,2024-01-01 00:00:00,x'
    malformed_lines = [
        'c,"open,u,2024-01-01 00:00:00,x',
        "c,p,u,2024-02-30 00:00:00,x",
        "c,p,u,2024-01-01 00:00:00,x,y",
    ]
    (tmp_path / "mixed.csv").write_text(
        "\n".join([HEADER, *malformed_lines, "", HEADER, valid_line])
    )
    (tmp_path / "late_header.csv").write_text("\n".join(["", HEADER, valid_line]))
    (tmp_path / "empty.csv").touch()
    assert values(footfall.read_events_csv(spark, str(tmp_path)), *EVENT_COLUMNS) == [
        (None, ' a\\"b ', None, 0, "x")
    ]
    counts_df = check_exports(spark, str(tmp_path)).drop("file_path")
    assert values(counts_df) == [
        ("late_header.csv", 0, 2, 0, 0, 0),
        ("mixed.csv", 1, 0, 1, 2, 2),
    ]


def test_strips_bom_from_header_in_files_and_stored_lines(spark, tmp_path):
    lines = [f"\ufeff{HEADER}", "\ufeffc,p,u,2024-01-01 00:00:00,x"]
    (tmp_path / "marked.csv").write_text("\n".join(lines))
    numbered_lines = [
        ("marked.csv", line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    lines_df = spark.createDataFrame(
        numbered_lines, "file_name string, line_no bigint, line_text string"
    )
    valid_df, _ = quarantine_lines(lines_df, str(tmp_path / "out"))
    for events_df in (
        valid_df,
        footfall.read_events_csv(spark, str(tmp_path / "marked.csv")),
    ):
        assert values(events_df, *EVENT_COLUMNS) == [("\ufeffc", "p", "u", 0, "x")]


def test_extracts_digits_only_from_single_valid_json_object(spark):
    invalid_payloads = [
        '{"k":5},"x":1',
        '{"k":8},"closed":true}',
        'null,"body":{"k":9}',
        '{"k":-0}',
        '{"k":5},{"k":6}',
    ]
    invalid_payloads += [
        '{"k":5},{"k":6}]',
        '"{\\"k\\":5}"',
        '[{"k":5}]',
        '{"k":5}]',
        '{"k":5,"a":-01}',
    ]
    invalid_payloads += [
        '{"k":5},{"k":"' + "x" * length + '"}]' for length in range(40)
    ]
    valid_payloads = {'{"k":0}': "0", '{"a":-0.5e-0,"k":"07"}': "07"}
    props_df = spark.createDataFrame(
        [(payload,) for payload in [*invalid_payloads, *valid_payloads]], "props string"
    )
    assert (
        dict(props_df.select("props", extract_json_digits("props", "k")).collect())
        == dict.fromkeys(invalid_payloads) | valid_payloads
    )


def test_report_and_label_jobs_match_sql_on_edge_case_exports(
    spark, awkward_shop, tmp_path
):
    (tmp_path / "in").mkdir()
    lines = sorted(read_table(spark, awkward_shop, "event_csv_lines").collect())
    for file_index, (_, file_lines) in enumerate(
        groupby(lines, lambda line: line.file_name)
    ):
        (tmp_path / "in" / f"{file_index}.csv").write_text(
            "\n".join(line.line_text for line in file_lines), newline=""
        )
    outputs = footfall.run_session_report(
        spark, str(tmp_path / "in"), str(tmp_path / "report"), exact_median=False
    )
    outputs["labelled"] = footfall.run_aggregate_sessions(
        spark, str(tmp_path / "in"), str(tmp_path / "labelled")
    )
    labelled_sql = f"SELECT {EVENT}, {OPAQUE_ID} AS session_id, {BOUNDS} FROM {gap_labels_sql(usable_rows_sql(), gap=18000)}"
    events_cte = (
        f"WITH shop_events AS (SELECT {EVENT} FROM {PARSED_LINES} WHERE fault IS NULL)"
    )
    for name, result_df in outputs.items():
        assert_matches_sql(
            result_df,
            awkward_shop,
            f"{events_cte} {labelled_sql if name == 'labelled' else query_sql(name)}",
        )


def test_reads_split_and_gzipped_files_with_long_fields(spark, tmp_path):
    long_name = 'a "b", ' * 50_000
    names = ["p"] * 3000 + ['"' + long_name.replace('"', '""') + '"']
    reordered_header = "product,category,userId,eventTime,eventType"
    text = "\n".join(
        [
            HEADER,
            *(
                f"c,{name},u,2024-01-01 00:00:00,x\n{reordered_header}"
                for name in names
            ),
        ]
    )
    (tmp_path / "plain.csv").write_text(text)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "50k"}):
        counts_df = (
            footfall.read_events_csv(spark, str(tmp_path)).groupBy("product").count()
        )
        assert values(counts_df) == [(long_name, 2), ("p", 6000)]


def test_export_round_trips_edge_case_strings(spark, tmp_path):
    fragments = [
        "",
        " ",
        "\t",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "#",
        "\0",
        "\ufeff",
        "\u2028",
        "null",
        "😀",
    ]
    texts = [
        None,
        "x" * 100_000,
        *("".join(parts) for parts in product(fragments, repeat=3)),
    ]
    df = spark.createDataFrame(
        [(text, n, text) for n, text in enumerate(texts)],
        "first string, n int, last string",
    )
    assert values(export_csv(df, str(tmp_path / "out"))) == values(df)


def test_export_overwrites_previous_output(spark, tmp_path):
    footfall.write_csv(events(spark, 1, 2, 3).repartition(3), str(tmp_path))
    footfall.write_csv(
        events(spark, 4.5, 4.5).repartition(2), str(tmp_path), single_file=True
    )
    (part_file,) = tmp_path.glob("*.csv")
    assert part_file.read_text().splitlines() == [
        HEADER,
        *["c,p,u,2024-01-01 00:00:04,open_page"] * 2,
    ]


def test_export_splits_large_partition_unless_single_file_is_set(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("footfall.sources.csv_exports.ROWS_PER_FILE", 2)
    events_df = events(spark, 1, 2, 3, 4, 5).coalesce(1)
    for single_file, row_counts in ((False, [1, 2, 2]), (True, [5])):
        assert values(export_csv(events_df, str(tmp_path), single_file)) == values(
            events_df
        )
        lines_per_file = [
            part_file.read_text().splitlines() for part_file in tmp_path.glob("*.csv")
        ]
        assert sorted((header, len(rows)) for header, *rows in lines_per_file) == [
            (HEADER, count) for count in row_counts
        ]


def test_bind_events_drops_invalid_timestamps_and_rejects_unknown_columns(spark):
    raw_df = spark.createDataFrame(
        [
            ("c", "p", 7, timestamp, "x")
            for timestamp in ("2024-01-01 00:00:01.9", "x", None)
        ]
    )
    events_df = footfall.bind_events(raw_df, dict(zip(EVENT_COLUMNS, raw_df.columns)))
    assert values(events_df) == [("c", "p", "7", 1, "x")]
    with pytest.raises(ValueError, match="userId"):
        footfall.bind_events(raw_df, {"userId": "_3"})


def test_report_job_overwrites_all_five_outputs(spark, exports, tmp_path):
    output_path = tmp_path / "output"
    (output_path / "top_products" / "_temporary").mkdir(parents=True)
    (output_path / "top_products" / "left-by-a-stopped-run.csv").write_text(
        "product,category,sessionDuration\nold,c,1\n"
    )
    main(["report", exports, str(output_path), "--gap", "1 minute", "--top-n", "1"])
    assert sorted(
        row["sessionId"] for row in read_csv_rows(output_path / "gap_sessions")
    ) == ["u_c_1", "u_c_1", "u_c_1", "u_c_2"]
    assert sorted(
        row["sessionId"] for row in read_csv_rows(output_path / "product_sessions")
    ) == ["u_1", "u_1", "u_2", "u_2"]
    assert read_csv_rows(output_path / "median_session_duration") == [
        {"category": "c", "median": "1"}
    ]
    assert read_csv_rows(output_path / "top_products") == [
        {"product": "p2", "category": "c", "sessionDuration": "1962"}
    ]
    (buckets,) = read_csv_rows(output_path / "user_time_buckets")
    assert buckets == {
        "category": "c",
        "less_1_min": "0",
        "from_1_to_1_5_min": "1",
        "more_5_min": "0",
    }


def test_report_supports_global_session_numbering(spark):
    tables = footfall.session_report(events(spark, 0, 10, 1000), numbering="global")
    assert values(tables["gap_sessions"], "session_id") == [(1,), (1,), (2,)]
    assert values(tables["user_time_buckets"]) == [("c", 1, 0, 0)]


def test_label_job_session_ids_are_deterministic(spark, exports, tmp_path):
    runs = []
    for _ in range(2):
        main(["label", exports, str(tmp_path / "output"), "--single-file"])
        runs.append(
            [
                (row["sessionId"], row["sessionEndTime"])
                for row in read_csv_rows(tmp_path / "output")
            ]
        )
    assert runs[0] == runs[1] == [(runs[0][0][0], "2024-01-01 00:16:40")] * 4


def test_job_rejects_overlapping_input_and_output_paths(spark, exports):
    for output_path in (exports, f"{exports}/..", f"file://{exports}/inside"):
        with pytest.raises(ValueError, match="inside each other"):
            footfall.run_aggregate_sessions(spark, exports, output_path)
