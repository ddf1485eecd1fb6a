from __future__ import annotations

import inspect

import pyarrow.parquet as pq
import pytest

from skyledger.cli import build_parser, discover_commands, main
from tests.support import at, make_poll, write_tables


@pytest.mark.parametrize("name", discover_commands())
def test_every_parameter_has_a_cli_option(name, capsys):
    parameters = [
        parameter
        for parameter in inspect.signature(discover_commands()[name]).parameters
        if parameter != "spark"
    ]
    with pytest.raises(SystemExit):
        build_parser().parse_args([name, "--help"])
    usage = capsys.readouterr().out.replace("--interval", "--pace")
    assert all(f"--{parameter.replace('_', '-')}" in usage for parameter in parameters)


def test_warehouse_processing_requires_output_dir_but_not_run_date():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["warehouse_processing", "--data-dir", "a"])
    args = build_parser().parse_args(
        ["warehouse_processing", "--data-dir", "a", "--output-dir", "b"]
    )
    assert args.run_date is None


def test_stream_command_processes_available_landing_files(
    spark, tmp_path, output_dir, capsys
):
    landing_dir = write_tables(
        tmp_path / "landing", polls=[make_poll(1, None, http_status=503)]
    )
    main(
        [
            "stream_poll_outages",
            "--data-dir",
            landing_dir,
            "--output-dir",
            output_dir,
            "--files-per-batch=1",
            "--show=5",
        ]
    )
    assert "Alpha" in capsys.readouterr().out
