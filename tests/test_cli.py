"""End-to-end CLI tests, from an empty directory to published marts."""

from pathlib import Path

import pytest

from tapehouse.cli import main
from tapehouse.named_queries import named_queries


@pytest.fixture
def run(warehouse, capsys):
    def run_command(*args: object) -> tuple[int, str]:
        exit_code = main([*map(str, args), "--warehouse", warehouse.root])
        return exit_code, capsys.readouterr().out.replace(" ", "")

    return run_command


def test_every_named_query_is_documented(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--queries"])
    output = capsys.readouterr().out
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    for name in named_queries():
        assert f"{name}\n    " in output and f"`{name}`" in readme
