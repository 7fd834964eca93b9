import numpy as np

from onblock.models.clusters import cluster_by_cause_mix
from onblock.models.queries import cluster_airports_by_cause
from onblock.plans.duckdb_sql import SILVER_ROWS
from onblock.schema import CAUSE_MINUTES, CAUSES
from tests.helpers import assert_same_rows, collect_tuples
from tests.samples import make_record, silver


def test_assigns_cause_shares_and_cluster_to_every_airport_with_delays(spark, dataset):
    total_sql = f"sum({' + '.join(CAUSE_MINUTES)})"
    shares_sql = ", ".join(
        f"sum({cause}_delay) / {total_sql} AS share_{cause}" for cause in CAUSES
    )
    expected_sql = f"""SELECT airport, {shares_sql} FROM {SILVER_ROWS} WHERE airport IS NOT NULL
                   GROUP BY airport HAVING {total_sql} > 0"""

    clustered_df = cluster_airports_by_cause(spark, dataset.folder).filter(
        "cluster_id BETWEEN 0 AND 3"
    )

    assert_same_rows(clustered_df.drop("cluster_id"), dataset.sql(expected_sql))


def test_clusters_converge_and_explain_most_variance(spark, sample):
    rows = np.array(
        collect_tuples(cluster_airports_by_cause(spark, sample.folder).drop("airport"))
    )
    points = rows[:, :-1]
    cluster_ids = rows[:, -1].astype(int)

    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).all()
    assert (
        squared_distances.min(axis=1).sum()
        <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )


def test_identical_cause_mixes_share_a_cluster_with_fewer_mixes_than_clusters(spark):
    records = [
        make_record(airport="A"),
        make_record(airport="B"),
        make_record(airport="C", nas_delay=900.0),
    ]

    cluster_ids = dict(
        collect_tuples(
            cluster_by_cause_mix(silver(spark, *records)), "airport", "cluster_id"
        )
    )

    assert cluster_ids["A"] == cluster_ids["B"] != cluster_ids["C"]
