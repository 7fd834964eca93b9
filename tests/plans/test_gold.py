import pyarrow.parquet as pq

from onblock.plans import gold
from onblock.plans.scratch_lakes import lake_with_silver
from onblock.plans.silver import read_silver, write_silver
from tests.helpers import list_data_files, collect_tuples
from tests.samples import make_record, silver


def test_gold_tables_are_written_in_published_sort_order(spark, sample, folder):
    with lake_with_silver(spark, sample.folder) as lake:
        row_counts = gold.build_gold(spark, lake.silver, folder)

    def read_column(table_name, column):
        return pq.read_table(sorted(list_data_files(f"{folder}/{table_name}")))[
            column
        ].to_pylist()

    airline_ranks = read_column("airline_performance", "performance_rank")
    delay_minutes = read_column("delay_causes", "total_delay_mins")
    airport_ranks = read_column("airport_rankings", "delay_rank")
    years = read_column("yearly_trends", "year")
    assert airline_ranks == sorted(airline_ranks)
    assert delay_minutes == sorted(delay_minutes, reverse=True)
    assert airport_ranks == sorted(airport_ranks)
    assert years == [None, *range(2013, 2024)]
    assert list(row_counts.values()) == [
        len(airline_ranks),
        len(delay_minutes),
        len(airport_ranks),
        len(years),
    ]


def test_min_flights_threshold_applies_per_airport_name_before_rounding(spark):
    flights_by_name = {"enough": 50_000.0, "almost": 49_999.6}
    records = [
        make_record(airport_name=name, arr_flights=count)
        for name, count in flights_by_name.items()
    ]

    rankings_df = gold.airport_rankings(silver(spark, *records))

    assert collect_tuples(rankings_df, "airport_name") == [("enough",)]


def test_zero_delay_months_count_towards_security_share(spark):
    causes_df = gold.delay_causes(
        silver(spark, make_record(), make_record(arr_delay=0.0, carrier_delay=0.0))
    )

    assert collect_tuples(causes_df, "avg_pct_carrier", "avg_pct_security") == [
        (50, 50)
    ]


def test_ranking_with_year_filter_prunes_other_partitions(spark, folder):
    write_silver(
        silver(spark, make_record(year=2020), make_record(year=2021, carrier="BB")),
        folder,
    )
    for path in list_data_files(f"{folder}/year=2020"):
        # Corrupt the file so the query fails if this partition is scanned.
        path.write_text("not Parquet")

    rankings_df = gold.airline_performance(
        gold.filter_years(read_silver(spark, folder), [2021])
    )

    assert collect_tuples(rankings_df, "carrier") == [("BB",)]
