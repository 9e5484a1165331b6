"""Tests for storage locations and isolation between runs."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyward.runtime import CHECKPOINT_DIR_KEY, materialize, get_checkpoint_root
from tallyward.sources.database import Database
from tallyward.sources.text_files import write_text_files


def create_session_without_checkpoint_dir(master):
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    return spark


def test_checkpoints_and_default_databases_use_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )
    assert Path(Database(spark).root).parent == checkpoint_dir


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_root(create_session_without_checkpoint_dir(master))


def test_second_writer_fails_on_version_conflict(spark, out):
    first_writer, second_writer = (
        Database(spark, out).table("numbers") for _ in range(2)
    )
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))
    assert Database(spark, out).table("numbers").read().count() == 1


def test_snapshot_remains_readable_after_table_is_replaced(spark, out):
    table = Database(spark, out).table("numbers")
    snapshot_df = table.replace(spark.range(1))
    assert (table.replace(spark.range(2)).count(), snapshot_df.count()) == (2, 1)


def test_only_superseded_table_and_file_versions_are_listed_as_unused(spark, out):
    database = Database(spark, out)
    chunks_df = spark.sql("select 'a.txt' as file_path, 0 as piece_no, 'a' as text")
    old_files_dir = database.publish_files("texts", chunks_df)
    database.save("numbers", spark.range(1))
    (old_data_dir,) = Path(out, "numbers/data").iterdir()
    Path(out, "notes.txt").touch()
    assert database.unused_folders() == []

    database.publish_files("texts", chunks_df)
    database.save("numbers", spark.range(2))
    assert database.unused_folders() == [str(old_data_dir), old_files_dir]


def test_write_text_files_rejects_overwrites_and_path_traversal(spark, tmp_path):
    def make_chunks(path):
        return spark.createDataFrame(
            [(path, 2, "b"), (path, 1, "a")],
            "file_path string, piece_no int, text string",
        )

    assert (
        write_text_files(
            make_chunks("x/y.txt"), str(tmp_path / "new files"), ("[", ",", "]")
        )
        == 1
    )
    assert (tmp_path / "new files/x/y.txt").read_text() == "[a,b]"
    with pytest.raises(FileExistsError):
        write_text_files(make_chunks("x/y.txt"), str(tmp_path / "new files"))
    with pytest.raises(Exception, match="Refusing to write outside"):
        write_text_files(make_chunks("../y.txt"), str(tmp_path / "other"))
    assert not (tmp_path / "y.txt").exists()
