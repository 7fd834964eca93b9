import pytest

from onblock.sources.commits import CommitConflict
from onblock.sources.releases import ReleaseStore
from tests.helpers import list_data_files, failing
from tests.samples import utc


@pytest.fixture
def series(spark, folder):
    store = ReleaseStore(spark, folder)
    store.publish({"a": spark.range(1), "b": spark.range(1)}, utc(2020))
    return store


def release_row_counts(release):
    return release.number, [df.count() for df in release.read_all().values()]


def test_publish_is_atomic_and_retryable(spark, series):
    with pytest.raises(Exception, match="made-up failure"):
        series.publish({"a": spark.range(2), "b": failing(spark.range(2))})
    assert release_row_counts(series.latest()) == (1, [1, 1])

    series.publish({"a": spark.range(2), "b": spark.range(2)})
    assert release_row_counts(series.latest()) == (2, [2, 2])


def test_earlier_releases_are_immutable_and_support_time_travel(spark, series):
    first_release_files = list_data_files(series.latest().folder)

    series.publish({"a": spark.range(2)}, utc(2022))

    assert series.as_of(utc(2019)) is None
    assert [series.as_of(utc(year)).number for year in (2020, 2021, 2022, 2023)] == [
        1,
        1,
        2,
        2,
    ]
    assert list_data_files(series.release(1).folder) == first_release_files


def test_publish_rejects_timestamp_before_latest_release(spark, series):
    with pytest.raises(ValueError, match="dated after"):
        series.publish({"a": spark.range(2)}, utc(2019))


def test_publishing_second_draft_of_same_release_conflicts(series):
    first_draft = series.draft()
    second_draft = series.draft()
    first_draft.publish()

    with pytest.raises(CommitConflict):
        second_draft.publish()
