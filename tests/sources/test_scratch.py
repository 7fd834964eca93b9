from unittest.mock import Mock

import pytest

from onblock.sources import files
from onblock.sources.scratch import (
    passes,
    create_scratch_folder,
    get_checkpoint_dir,
    temporary_folder,
)


def make_cluster_session(conf):
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_checkpoint_dir_is_read_from_cluster_config():
    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})

    assert get_checkpoint_dir(session) == "hdfs:///shared"


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))


def test_scratch_folders_are_unique(spark):
    first_folder = create_scratch_folder(spark, "trial")
    second_folder = create_scratch_folder(spark, "trial")

    assert first_folder != second_folder
    assert first_folder.startswith(get_checkpoint_dir(spark))


def test_temporary_folder_cleanup_preserves_sibling_folders(spark):
    sibling_folder = create_scratch_folder(spark, "trial")

    with temporary_folder(spark, "trial") as folder:
        files.write_text(spark, f"{folder}/note", "text")

    assert not files.exists(spark, folder)
    assert files.exists(spark, sibling_folder)


def test_passes_retains_last_two_iterations_and_cleans_up_on_exit(spark):
    def check_paths_exist():
        return [files.exists(spark, path) for path in paths]

    with passes(spark) as iterations:
        paths = [
            next(iterations).store(spark.range(1)).inputFiles()[0] for _ in range(3)
        ]
        assert check_paths_exist() == [False, True, True]

    assert not any(check_paths_exist())
