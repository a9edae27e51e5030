"""Tests for the CLI and the shared scratch directory."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from reachline.__main__ import main
from reachline.session import (
    materialize,
    run_concurrently,
    new_scratch_path,
    temporary_results,
)


def test_job_parameters_map_to_cli_options(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "default_threshold_sensitivity",
            awkward_dir,
            "--thresholds",
            "5",
            "9",
            "--save",
            output_path,
        ]
    )
    assert {
        row.threshold_minutes for row in spark.read.parquet(output_path).collect()
    } == {5, 9}


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "Rank the areas" in capsys.readouterr().out


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark)


def test_only_temporary_results_are_removed(spark):
    before_df = materialize(spark.range(3))
    with temporary_results(spark):
        [temp_df] = run_concurrently(spark, lambda: materialize(spark.range(4)))
        files = [Path(urlparse(uri).path) for uri in temp_df.inputFiles()]
        assert all(file.exists() for file in files)
    after_df = materialize(spark.range(5))
    assert not any(file.exists() for file in files)
    assert (before_df.count(), after_df.count()) == (3, 5)


def test_cluster_requires_checkpoint_dir():
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = (
        cluster_session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session)
