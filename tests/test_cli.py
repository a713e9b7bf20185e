"""Tests for the CLI, using the shared test SparkSession and synthetic input data."""

import inspect
from pathlib import Path

import pytest

from flowsieve import cli
from flowsieve.plans import preparation
from tests import samples
from tests.brute_force import assert_same_rows


@pytest.fixture(autouse=True)
def own_session(spark, monkeypatch) -> None:
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_command_accepts_input_output_and_64_bit_seed(tmp_path, capsys):
    (tmp_path / "in.csv").write_text(
        "\n".join(samples.make_valid_lines(400) + samples.make_edge_case_lines())
    )
    command = ["tree", str(tmp_path / "in.csv"), str(tmp_path / "out")]
    cli.main([*command, "12345678901"])
    assert "12345678901" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="already exists"):
        cli.main(command)


def test_missing_input_error_includes_path(tmp_path):
    with pytest.raises(SystemExit, match="does not exist.*absent"):
        cli.main(["regression", str(tmp_path / "absent"), str(tmp_path / "out")])


def test_rejects_seed_outside_int64_range(capsys):
    with pytest.raises(SystemExit):
        cli.main(["regression", "in", "out", str(2**63)])
    assert "64-bit" in capsys.readouterr().err


def test_plan_accepts_seed_and_saves_result(spark, awkward, tmp_path):
    output_path = str(tmp_path / "sides")
    cli.main(
        ["plan", "train_test_split", awkward, "--seed", "7", "--save", output_path]
    )
    expected = preparation.train_test_split(spark, awkward, 7).toArrow()
    assert_same_rows(spark.read.parquet(output_path), expected)


def test_plan_writes_files_to_output_folder(awkward, tmp_path):
    cli.main(["plan", "quarantine_lines", awkward, "--output", str(tmp_path)])
    assert (tmp_path / "quarantine" / "_SUCCESS").exists()


def test_rejects_unsupported_plan_option(awkward):
    with pytest.raises(SystemExit, match="class_balance takes no --seed"):
        cli.main(["plan", "class_balance", awkward, "--seed", "7"])


def test_lists_plans_with_descriptions(capsys):
    cli.main(["plans"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == cli.discover_plans().keys()
        and "ROC" in descriptions["roc_curve"]
    )


def test_catalogue_documents_every_plan():
    catalogue = " ".join(
        (Path(__file__).parents[1] / "docs" / "plans.md").read_text().split()
    )
    for name, plan in cli.discover_plans().items():
        assert f"### {name} {inspect.getdoc(plan).splitlines()[0]}" in catalogue
