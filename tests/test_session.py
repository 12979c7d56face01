from pathlib import Path
from unittest.mock import Mock

import pytest

from galesift.__main__ import main, discover_queries
from galesift.queries import detection_sql
from galesift.session import materialize, get_shared_dir
from tests.support import assert_same_rows, run_sql


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_materialize_checkpoints_to_shared_dir(spark):
    assert materialize(spark.range(3)).count() == 3
    assert (
        get_shared_dir(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )


def test_shared_dir_requires_checkpoint_config_on_cluster():
    assert (
        get_shared_dir(make_mock_session("yarn", "hdfs:///scratch/"))
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session("yarn", None))


def test_shared_dir_defaults_to_temp_dir_in_local_mode():
    assert Path(get_shared_dir(make_mock_session("local[2]", None))).is_dir()


def test_cli_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_queries())
    main(
        [
            "query",
            "park_registry",
            "--tables",
            odd_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_sql(detection_sql.PARK_REGISTRY, odd_dir),
    )
