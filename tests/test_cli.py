"""Tests for the command-line interface."""

import inspect

import pytest

from brokerbook.cli import COMMANDS, OPTIONS, build_parser, run_command
from tests.samples import make_holder_line
from tests.support import collect_by_key


@pytest.fixture
def command(spark):
    return lambda *args: run_command(spark, build_parser().parse_args(map(str, args)))


@pytest.mark.parametrize("name", COMMANDS)
def test_every_required_job_parameter_has_a_cli_option(name):
    parameters = inspect.signature(COMMANDS[name]).parameters.values()
    assert {
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    } <= {*OPTIONS, "inputs"}


def test_land_load_and_show_round_trip(spark, command, tmp_path, data_dir, capsys):
    inbox = tmp_path / "inbox"
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    inbox.mkdir()
    (inbox / "HOLDER_01.csv").write_text(make_holder_line(1, "7", "Ana")["raw_line"])
    command("land", *warehouse_args, "--inbox", inbox)
    command(
        "load-holders", *warehouse_args, "--tables", data_dir / "sf0.001", "--landed"
    )
    assert capsys.readouterr().out.count("HOLDER_01.csv") == 2
    command(
        "show",
        *warehouse_args,
        "--table-name",
        "policyholders",
        "--output",
        tmp_path / "out"
    )
    assert collect_by_key(
        spark.read.parquet(str(tmp_path / "out")), "policy_no", "holder_name"
    ) == {"7": "Ana"}


def test_query_command_prints_results(command, data_dir, capsys):
    command("query", "--query", "risk_classification", "--tables", data_dir / "sf0.001")
    assert "guarantee_code" in capsys.readouterr().out
