"""The command-line runner lists jobs, shows a result and writes Parquet."""

from tests.conftest import data_dir
from tillflow.__main__ import available, main


def test_lists_and_runs(spark, scratch, capsys):
    assert "sales_by_category" in available() and "true_sales_by_state" in available()
    assert main([]) == 0
    assert "order_summary" in capsys.readouterr().out
    assert main(["status_breakdown", data_dir("sf0.001"), "--show", "2"]) == 0
    assert main(["true_sales_by_category", data_dir("sf0.001"), "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0
