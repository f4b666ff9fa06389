"""Tests for the command-line interface, excluding CSV job outputs."""

import csv

import pytest

from footfall.cli import duration, main
from footfall.plans.catalog import QUERIES


@pytest.mark.parametrize(
    ("command", "expected"), [("label", "2024-01-01 00:16:40"), ("check", "export.csv")]
)
def test_prints_preview_when_output_path_is_omitted(
    spark, tmp_path, capsys, command, expected
):
    (tmp_path / "export.csv").write_text(
        "category,product,userId,eventTime,eventType\nc,p,u,2024-01-01 00:16:40,x\n"
    )
    main([command, str(tmp_path)])
    assert expected in capsys.readouterr().out


def test_query_applies_cutoff_and_writes_parquet(spark, tiny_shop, tmp_path):
    output_path = str(tmp_path / "forecast")
    main(
        [
            "query",
            "forecast_hourly_sessions",
            tiny_shop,
            output_path,
            "--cutoff",
            "2025-03-20",
        ]
    )
    assert (
        spark.read.parquet(output_path).selectExpr("string(min(hour_start))").first()[0]
        == "2025-03-20 00:00:00"
    )


def test_query_applies_gap_top_n_and_single_file_options(spark, tiny_shop, tmp_path):
    def run_export(name: str, *options: str) -> list[dict]:
        main(
            [
                "query",
                name,
                tiny_shop,
                "--folder",
                str(tmp_path / name),
                "--single-file",
                *options,
            ]
        )
        (file,) = (tmp_path / name).glob("*.csv")
        return list(csv.DictReader(file.read_text().splitlines()))

    top_products = run_export("top_products", "--top-n", "1")
    assert len(
        {
            (row["category"], row["sessionDuration"])
            for row in top_products
            if row["category"]
        }
    ) == len({row["category"] for row in top_products} - {""})
    assert {
        row["median"] for row in run_export("median_session_duration", "--gap", "0")
    } == {"1"}


def test_query_rejects_unsupported_option():
    with pytest.raises(SystemExit, match="takes no --folder"):
        main(["query", "session_funnel", "tables", "--folder", "state"])


def test_lists_all_queries_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)


def test_parses_durations_and_rejects_unsupported_units():
    assert [duration(text) for text in ("300", "5m", "5 minute", "2 hours", "1d")] == [
        300,
        300,
        300,
        7200,
        86_400,
    ]
    with pytest.raises(SystemExit):
        main(["label", "in", "--gap", "5ms"])
