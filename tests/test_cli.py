"""Tests for the CLI and for how jobs resolve their input tables and working directory."""

from types import SimpleNamespace

import pytest

from riskframe import cli
from riskframe.errors import MissingInputError
from riskframe.plans.preparation.derivations import (
    derive_bureau_flags,
    derive_card_flags,
)
from riskframe.session import get_shared_dir
from riskframe.sources.folders import read_current_version
from tests.support import make_dataframe


def test_job_accepts_options_and_writes_output(spark, data_dir, tmp_path, capsys):
    cli.main(
        ["business_gain", data_dir, "--threshold", "1", "--output-dir", str(tmp_path)]
    )
    assert "ext_source_2" in capsys.readouterr().out
    output_rows = read_current_version(
        spark, f"{tmp_path}/results/business_gain"
    ).collect()
    assert [row.tp + row.fp for row in output_rows] == [0, 0, 0]


def test_every_job_is_listed_in_help_and_has_a_docstring(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in cli.discover_jobs().items()
    )


def test_reads_catalog_tables_with_uppercase_columns(spark):
    statuses_df = make_dataframe(
        spark, SK_ID_BUREAU=[1], MONTHS_BALANCE=[-1], STATUS=["2"]
    )
    statuses_df.createOrReplaceGlobalTempView("bureau_balance")
    assert derive_bureau_flags(spark, "catalog:global_temp").first().past_due
    with pytest.raises(MissingInputError, match="credit_card_balance"):
        derive_card_flags(spark, "catalog:global_temp")


def test_shared_dir_must_be_configured_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
