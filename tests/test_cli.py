"""The command line runs a report and a load by name."""

from strata.__main__ import main


def test_cli_runs_a_report_and_the_checks(spark, sf001, tmp_path, capsys):
    main(["sales_by_month", sf001, "--warehouse", str(tmp_path / "wh"), "--show", "2"])
    assert "month_start" in capsys.readouterr().out
    main(["load-silver", sf001, "--warehouse", str(tmp_path / "wh"), "--show", "10"])
    assert "crm_sales_details" in capsys.readouterr().out
