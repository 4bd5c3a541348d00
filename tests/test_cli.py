"""The command-line full load on a landing folder of Parquet files."""

from __future__ import annotations

from tests.edge_tables import edge_raw, write_landing_folder
from tillroll.__main__ import main
from tillroll.sources.sales_store import read_sales


def test_full_load_from_the_command_line(spark, tmp_path, capsys):
    folder = write_landing_folder(edge_raw(spark), str(tmp_path / "landing"))
    table = str(tmp_path / "sales_summary")
    assert main([folder, table]) == 0
    out = capsys.readouterr().out
    assert "stored 5 sales rows" in out
    assert "duplicates=1" in out
    assert sorted(r.order_id for r in read_sales(spark, table).collect()) == ["O1", "O10", "O11", "O2", "O3"]


def test_usage_without_arguments(capsys):
    assert main([]) == 2
