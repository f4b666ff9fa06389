"""Tests for the corpus query CLI."""

from footfall.llm.__main__ import main
from footfall.sources.tables import read_table


def test_query_writes_parquet_or_prints_preview(spark, tiny_shop, tmp_path, capsys):
    main(["license_scan", tiny_shop, f"{tmp_path}/scan.parquet"])
    assert (
        read_table(spark, str(tmp_path), "scan").count()
        == read_table(spark, tiny_shop, "documents").count()
    )
    main(["license_scan", tiny_shop])
    assert "base_labels" in capsys.readouterr().out
