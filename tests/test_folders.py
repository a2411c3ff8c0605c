"""Tests for resolving the shared directory used for intermediate data."""

from unittest.mock import Mock

import pytest

from aislecast.sources.folders import file_size, get_shared_folder


def mock_spark_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = mock_spark_session("yarn", "hdfs:///shared")
    assert get_shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark_session("yarn", None))


def test_local_session_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_shared_folder(mock_spark_session("local[8]", None)).startswith(
        str(tmp_path)
    )


@pytest.mark.parametrize("setting, n_removed", [(None, 1), ("/named/by/the/user", 0)])
def test_only_temp_dir_is_deleted_on_exit(monkeypatch, tmp_path, setting, n_removed):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    file_system = Mock()
    monkeypatch.setattr(
        "aislecast.sources.folders._locate", lambda _, path: (file_system, path)
    )
    get_shared_folder(mock_spark_session("local[8]", setting))
    assert file_system.deleteOnExit.call_count == n_removed


def test_file_size_is_zero_for_directories_and_missing_paths(spark, tmp_path):
    (tmp_path / "file").write_bytes(b"12345")
    paths = (tmp_path / "file", tmp_path, tmp_path / "missing")
    assert [file_size(spark, str(path)) for path in paths] == [5, 0, 0]
