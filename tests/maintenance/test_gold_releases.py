from onblock.maintenance.gold_releases import refresh_airport_rankings
from onblock.plans.gold import airport_rankings
from onblock.sources.releases import ReleaseStore
from tests.helpers import assert_same_rows
from tests.samples import bronze, make_record, silver, utc


def test_refresh_counts_out_of_order_and_redelivered_loads_once(spark, folder):
    first, second = (
        make_record(ingested_at=utc(year), arr_flights=30_000.0, arr_delay=minutes)
        for year, minutes in ((2020, 30_000.0), (2021, 30_300.0))
    )
    store = ReleaseStore(spark, folder)

    for batch in ([second], [first, second], [first]):
        release = refresh_airport_rankings(store, bronze(spark, *batch))

    assert store.release(1).read("airport_rankings").isEmpty()
    expected_df = airport_rankings(silver(spark, first, second))
    assert_same_rows(release.read("airport_rankings"), expected_df)
