"""DuckDB reference SQL for the maintenance queries, as full rebuilds from the input tables."""

from onblock.plans.duckdb_sql import (
    MEAN_DELAY,
    SILVER_ROWS,
    control_totals_sql,
    fill_measures_sql,
    gold_sql,
    gold_metrics_sql,
    silver_sql,
    union_all_sql,
    utc_midnight_sql,
)
from onblock.quality.duckdb_sql import VALIDATED_RECORDS, LOAD_VALIDATION_RESULTS
from onblock.schema import MEASURES, SOURCE_COLUMNS

KEY = "carrier, airport, year, month"
HAS_KEY = "carrier IS NOT NULL AND airport IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL"
SOURCE_LIST = ", ".join(SOURCE_COLUMNS)


def silver_before_sql(cutoff_date: str) -> str:
    """Return SQL for the Silver rows ingested before a UTC date."""
    return f"(SELECT * FROM {SILVER_ROWS} WHERE ingested_at < {utc_midnight_sql(cutoff_date)})"


def gold_before_sql(cutoff_date: str) -> dict[str, str]:
    """Return SQL for each Gold table, built from the records ingested before a UTC date."""
    return gold_sql(silver_before_sql(cutoff_date))


_MAX_DATE = "9999-12-31"
_RUN_CUTOFFS = ("2019-01-01", "2022-01-01", _MAX_DATE, _MAX_DATE)

SILVER_YEARS_BY_RUN = union_all_sql(
    f"""SELECT {run_no} AS run_no, year,
               count(*) FILTER (ingested_at >= {utc_midnight_sql(start)}) AS rows_added,
               count(*) AS rows_stored, sum(arr_flights) AS total_flights,
               (SELECT max(ingested_at) FROM monthly_delays WHERE ingested_at < {utc_midnight_sql(end)})
                   AS watermark
        FROM {SILVER_ROWS} WHERE ingested_at < {utc_midnight_sql(end)} GROUP BY year"""
    for run_no, (start, end) in enumerate(
        zip(("0001-01-01", *_RUN_CUTOFFS), _RUN_CUTOFFS), start=1
    )
)

LOAD_OUTCOMES_BY_RUN = f"""
    SELECT run_no::INT AS run_no, ingested_at,
           1 + (ingested_at >= {utc_midnight_sql(_RUN_CUTOFFS[0])})::INT + (ingested_at >= {utc_midnight_sql(_RUN_CUTOFFS[1])})::INT
               AS judged_in_run,
           accepted, row_count, published_rows,
           CASE WHEN accepted THEN faulty_rows ELSE row_count END AS quarantined_rows
    FROM ({LOAD_VALIDATION_RESULTS}), range(1, 5) AS runs(run_no)
    WHERE judged_in_run <= run_no
"""

AIRPORT_RANKINGS_BY_RUN = union_all_sql(
    f"SELECT {run_no} AS run_no, * FROM ({gold_before_sql(end)['airport_rankings']})"
    for run_no, end in enumerate(_RUN_CUTOFFS[:3], start=1)
)

LATEST_RECORDS = f"""
    SELECT *, count(*) OVER (PARTITION BY {KEY}) AS version_count
    FROM {fill_measures_sql("monthly_delays")} WHERE {HAS_KEY}
    QUALIFY row_number() OVER (
        PARTITION BY {KEY}
        ORDER BY ingested_at DESC, {", ".join(f"{name} DESC" for name in MEASURES)},
                 carrier_name DESC NULLS LAST, airport_name DESC NULLS LAST) = 1
"""

_VALID_REVISIONS = f"""(
    SELECT DISTINCT * FROM delay_revisions WHERE change_type IN ('upsert', 'delete') AND {HAS_KEY}
)"""


def _latest_revisions_before_sql(cutoff_date: str) -> str:
    return f"""(
        SELECT * FROM {_VALID_REVISIONS} WHERE revised_at < {utc_midnight_sql(cutoff_date)}
        QUALIFY row_number() OVER (PARTITION BY {KEY}
                                   ORDER BY revised_at DESC, revision_id DESC) = 1
    )"""


def _revised_archive_sql(latest_revisions: str) -> str:
    return f"""
        SELECT {SOURCE_LIST}, revision_id FROM {latest_revisions} WHERE change_type = 'upsert'
        UNION ALL
        SELECT {SOURCE_LIST}, NULL FROM monthly_delays ANTI JOIN {latest_revisions} USING ({KEY})
    """


LATEST_REVISIONS = _latest_revisions_before_sql(_MAX_DATE)
REVISED_ARCHIVE = _revised_archive_sql(LATEST_REVISIONS)

REVISED_GOLD_BY_RUN = union_all_sql(
    f"SELECT {run_no} AS run_no, * FROM ({gold_metrics_sql(silver_sql(f'({archive})'))})"
    for run_no, archive in enumerate(
        [
            _revised_archive_sql(_latest_revisions_before_sql("2024-10-01")),
            *[REVISED_ARCHIVE] * 2,
        ],
        start=1,
    )
)


def _yearly_metrics_sql(records: str) -> str:
    return f"""(SELECT year, sum(arr_flights) AS flights, {MEAN_DELAY}
                FROM {silver_sql(records)} GROUP BY year)"""


REVISION_IMPACT = f"""
    WITH changes AS (
        SELECT year,
               count(*) FILTER (change_type = 'upsert' AND is_stored IS NULL) AS keys_inserted,
               count(*) FILTER (change_type = 'upsert' AND is_stored) AS keys_replaced,
               count(*) FILTER (change_type = 'delete' AND is_stored) AS keys_deleted
        FROM (SELECT DISTINCT {KEY}, true AS is_stored FROM monthly_delays)
        FULL JOIN {LATEST_REVISIONS} USING ({KEY})
        WHERE year IS NOT NULL GROUP BY year
    )
    SELECT changes.*,
           coalesce(earlier.flights, 0) AS flights_before,
           coalesce(later.flights, 0) AS flights_after,
           earlier.avg_delay_per_flight AS avg_delay_before,
           later.avg_delay_per_flight AS avg_delay_after
    FROM changes
    LEFT JOIN {_yearly_metrics_sql("monthly_delays")} AS earlier USING (year)
    LEFT JOIN {_yearly_metrics_sql(f"({REVISED_ARCHIVE})")} AS later USING (year)
"""

VERSION_HISTORY = f"""
    SELECT revision_id, {KEY},
           (count(*) FILTER (change_type = 'upsert') OVER issue)::INT AS version_no,
           arr_flights, arr_del15, arr_delay, revised_at AS valid_from,
           lead(revised_at) OVER issue AS valid_to, lead(change_type) OVER issue AS ended_by,
           valid_to IS NULL AS is_current
    FROM {_VALID_REVISIONS}
    WINDOW issue AS (PARTITION BY {KEY} ORDER BY revised_at, revision_id)
    QUALIFY change_type = 'upsert'
"""

AIRLINE_RANKINGS_AS_OF = union_all_sql(
    f"""SELECT DATE '{as_of}' AS as_of, {version_no} AS version_no, carrier, carrier_name,
               total_flights, avg_delay_per_flight, performance_rank
        FROM ({gold_before_sql(publish_date)["airline_performance"]})"""
    for as_of, version_no, publish_date in (
        ("2019-06-30", 1, "2017-01-01"),
        ("2021-01-01", 2, "2021-01-01"),
        ("2025-06-30", 3, "2025-01-01"),
    )
)

CHANGED_METRICS = f"""
    WITH keyed AS (
        SELECT is_later, metric_value,
               struct_pack(table_name, code, label, year, metric) AS figure
        FROM (SELECT false AS is_later, * FROM ({gold_metrics_sql(silver_before_sql("2024-01-01"))})
              UNION ALL
              SELECT true, * FROM ({gold_metrics_sql(SILVER_ROWS)}))
    )
    SELECT unnest(figure), earlier.metric_value AS value_before, later.metric_value AS value_after
    FROM (SELECT * FROM keyed WHERE NOT is_later) AS earlier
    FULL JOIN (SELECT * FROM keyed WHERE is_later) AS later USING (figure)
    WHERE value_before IS DISTINCT FROM value_after
"""

# The compaction report without file counts, which depend on the cluster.
COMPACTED_YEARS = control_totals_sql(SILVER_ROWS, "year")

SILVER_YEARS_BY_COMMIT = f"""
    WITH silver AS MATERIALIZED (
        SELECT *, ingested_at >= {utc_midnight_sql("2023-01-01")} AS is_new,
               coalesce(year BETWEEN 2018 AND 2022, false) AS is_backfilled
        FROM {silver_sql(VALIDATED_RECORDS)}
    ), loads AS (
        SELECT DISTINCT ingested_at >= {utc_midnight_sql("2023-01-01")} AS is_new FROM monthly_delays
    ), seen AS (
        SELECT 'both_written' AS moment,
               (SELECT count(*) FROM loads WHERE NOT is_new)::INT AS version_no, *
        FROM silver WHERE NOT is_new
        UNION ALL
        SELECT 'load_committed', (SELECT count(*) FROM loads)::INT, * FROM silver
        UNION ALL
        SELECT 'backfill_committed', (SELECT count(*) + 1 FROM loads)::INT, *
        FROM silver WHERE reasons = '' OR NOT is_backfilled
    )
    SELECT *, coalesce(year IN (SELECT year FROM silver WHERE is_new AND is_backfilled), false)
                  AS conflicted
    FROM ({control_totals_sql("seen", "moment, version_no, year")})
"""
