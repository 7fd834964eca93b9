from functools import partial

from onblock.session import run_concurrently
from onblock.sources.commits import CommitLog


def test_latest_returns_last_committed_version_as_log_grows(spark, folder):
    log = CommitLog(spark, folder)

    for version in range(1, 19):
        assert log.latest() == version - 1
        assert log.try_write(version, {"number": version})


def test_exactly_one_concurrent_writer_commits_each_version(spark, folder):
    log = CommitLog(spark, folder)

    for version in range(1, 6):
        results = run_concurrently(
            spark, [partial(log.try_write, version, {"by": n}) for n in range(8)]
        )

        assert results.count(True) == 1
        assert log.read(version) == {"by": results.index(True)}
