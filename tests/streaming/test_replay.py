import pytest

from onblock.streaming.replay import replay
from onblock.streaming.sinks import foreach_batch
from tests.helpers import collect_tuples
from tests.samples import make_arrivals_df, make_flight


@pytest.mark.parametrize("in_order_of", ["reported_at", None])
def test_replay_delivers_each_row_once_with_optional_ordering(spark, in_order_of):
    hours = [-90_000, *range(200), 90_000]
    flights_df = make_arrivals_df(
        spark, *(make_flight(hour, due=hour) for hour in reversed(hours))
    )
    batches = []

    def collect_batches(stream_df):
        return foreach_batch(
            stream_df,
            lambda batch_df: batches.append(collect_tuples(batch_df, "flight_id")),
        )

    replay(flights_df.repartition(4), collect_batches, in_order_of, deliveries=4)

    delivered_hours = [hour for batch in batches for (hour,) in batch]
    assert len(batches) == 4
    assert (delivered_hours if in_order_of else sorted(delivered_hours)) == hours
