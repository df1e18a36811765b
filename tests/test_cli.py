"""Tests for the command-line interface."""

from decimal import Decimal

import pytest

from pricehouse import cli
from tests.support import timestamp_at, day, values


def test_options_are_parsed_using_job_parameter_types():
    parser = cli.build_parser(cli.discover_jobs())
    assert "95% of it" in " ".join(parser.format_help().split())
    parse = parser.parse_args
    assert parse(
        ["roll_back_warehouse", "d", "--cutoff", "2024-01-05T06:00"]
    ).cutoff == timestamp_at(5, 6)
    assert parse(["scd2_merge", "d", "--run-date", "2024-01-05", "--strict"]).strict
    with pytest.raises(SystemExit):
        parse(["roll_back_warehouse", "d"])
    options = parse(["compare_price_tolerances", "d", "--tolerances", "0.1", "2"])
    assert options.tolerances == [Decimal("0.1"), Decimal(2)]


def test_job_prints_or_writes_result(spark, tables, tmp_path, capsys):
    tables.add("products", {}).add("fx_rates", {})
    command = ["convert_with_fallback_rate", tables.path, "--run-date", "2024-01-01"]
    cli.main([*command, "--local-currency", "CLP"])
    assert "CLP" in capsys.readouterr().out
    output_path = str(tmp_path / "result")
    cli.main([*command, "--output", output_path])
    assert values(spark.read.parquet(output_path), "price_date", "fx_rate") == [
        (day(1), 1)
    ]
