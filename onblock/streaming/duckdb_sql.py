"""DuckDB batch SQL equivalents of the streaming jobs' final output tables."""

from onblock.maintenance.duckdb_sql import SOURCE_LIST, LATEST_REVISIONS
from onblock.plans.duckdb_sql import (
    PARSED_LINES,
    SILVER_ROWS,
    control_totals_sql,
    severity_sql,
)
from onblock.schema import CAUSE_MINUTES, CAUSES

FLIGHTS = """(
    SELECT DISTINCT *, coalesce(outcome = 'landed' AND arr_delay >= 15, false) AS is_late,
           CASE WHEN is_late THEN arr_delay ELSE 0 END AS late_mins,
           epoch_us(scheduled_at) AS due_us, make_timestamp(due_us) AS due_utc,
           epoch_us(reported_at) - due_us AS lag_us
    FROM flight_arrivals
)"""
_HOUR_US = 3_600_000_000
_TIMELY_FLIGHTS = f"(SELECT * FROM {FLIGHTS} WHERE lag_us <= {24 * _HOUR_US})"

BRONZE_BY_FILE = control_totals_sql(PARSED_LINES, "file_name, year")

REVISED_RECORDS = f"""
    SELECT {SOURCE_LIST}, revision_id, revised_at FROM {LATEST_REVISIONS}
    WHERE change_type = 'upsert'
"""

INTAKE_STATUSES = f"""
    SELECT flight_id, carrier, airport, scheduled_at,
           CASE WHEN carrier IS NULL OR airport IS NULL OR scheduled_at IS NULL OR outcome IS NULL
                  OR outcome NOT IN ('landed', 'cancelled', 'diverted') THEN 'invalid'
                WHEN lag_us > {24 * _HOUR_US} THEN 'overdue' ELSE 'accepted' END AS intake_status,
           floor(lag_us / 1000000)::BIGINT AS report_lag_seconds
    FROM {FLIGHTS}
"""

_ATTRIBUTED_MINUTES = " + ".join(
    f"coalesce({minutes}, 0)::BIGINT" for minutes in CAUSE_MINUTES
)
_CAUSE_MEASURES = ", ".join(
    f"""coalesce(sum({cause}_delay / explained) FILTER (is_late AND explained > 0), 0)
            AS {cause}_ct,
        coalesce(sum({cause}_delay) FILTER (is_late), 0)::DOUBLE AS {cause}_delay"""
    for cause in CAUSES
)
MONTHLY_RECORDS = f"""
    SELECT {SOURCE_LIST}
    FROM (SELECT year(due_utc)::INT AS year, month(due_utc)::INT AS month, carrier, airport,
                 count(*)::DOUBLE AS arr_flights, (count(*) FILTER (is_late))::DOUBLE AS arr_del15,
                 (count(*) FILTER (outcome = 'cancelled'))::DOUBLE AS arr_cancelled,
                 (count(*) FILTER (outcome = 'diverted'))::DOUBLE AS arr_diverted,
                 sum(late_mins)::DOUBLE AS arr_delay, {_CAUSE_MEASURES}
          FROM (SELECT *, {_ATTRIBUTED_MINUTES} AS explained FROM {FLIGHTS})
          WHERE carrier IS NOT NULL AND airport IS NOT NULL AND scheduled_at IS NOT NULL
          GROUP BY 1, 2, 3, 4)
    LEFT JOIN carriers USING (carrier) LEFT JOIN airports USING (airport)
"""

AIRPORT_HOURS = f"""
    SELECT airport, to_timestamp(floor(due_us / {_HOUR_US}) * 3600) AS window_start,
           count(*) AS flights, count(*) FILTER (is_late) AS late_flights,
           count(*) FILTER (outcome = 'cancelled') AS cancelled_flights,
           sum(late_mins)::BIGINT AS delay_mins, delay_mins / flights AS avg_delay_per_flight,
           (flights - late_flights) / flights * 100 AS on_time_pct
    FROM {_TIMELY_FLIGHTS} WHERE airport IS NOT NULL GROUP BY 1, 2
"""

AIRLINE_ALERTS = f"""
    SELECT *, {severity_sql("avg_delay_per_flight")} AS delay_category
    FROM (SELECT carrier, to_timestamp((floor(due_us / {_HOUR_US}) - back) * 3600) AS window_start,
                 count(*) AS flights, count(*) FILTER (is_late) AS late_flights,
                 sum(late_mins) / count(*) AS avg_delay_per_flight
          FROM (SELECT *, unnest([0, 1, 2]) AS back FROM {_TIMELY_FLIGHTS})
          WHERE carrier IS NOT NULL GROUP BY 1, 2)
    WHERE flights >= 3 AND avg_delay_per_flight >= 20
"""

AIRPORT_DAYS = f"""
    SELECT live.*, baseline_delay,
           CASE WHEN baseline_delay > 0 THEN live_delay / baseline_delay END AS delay_ratio
    FROM (SELECT airport, due_utc::DATE AS flight_date, count(*) AS flights,
                 sum(late_mins) / count(*) AS live_delay
          FROM {_TIMELY_FLIGHTS} WHERE airport IS NOT NULL GROUP BY 1, 2) AS live
    LEFT JOIN (SELECT airport, month, sum(arr_delay) / sum(arr_flights) AS baseline_delay
               FROM {SILVER_ROWS} GROUP BY 1, 2) AS norm
           ON norm.airport = live.airport AND norm.month = month(flight_date)
"""

DISRUPTION_EPISODES = f"""
    WITH disrupted AS (
        SELECT *, due_us - lag(due_us) OVER (PARTITION BY airport ORDER BY due_us) AS pause_us
        FROM {_TIMELY_FLIGHTS} WHERE airport IS NOT NULL AND (is_late OR outcome = 'cancelled')
    )
    SELECT airport, min(scheduled_at) AS first_at, max(scheduled_at) AS last_at,
           count(*) FILTER (is_late) AS late_flights,
           count(*) FILTER (NOT is_late) AS cancelled_flights, sum(late_mins)::BIGINT AS delay_mins
    FROM (SELECT *, count(*) FILTER (pause_us > {_HOUR_US})
                        OVER (PARTITION BY airport ORDER BY due_us) AS episode FROM disrupted)
    GROUP BY airport, episode HAVING count(*) >= 3
"""

DELAY_PAIRS = f"""
    SELECT onward.flight_id, onward.inbound_flight_id, onward.carrier, onward.outcome,
           inbound.arr_delay AS inbound_delay, onward.arr_delay,
           CASE WHEN onward.outcome = 'landed' THEN inbound.arr_delay::BIGINT - onward.arr_delay END
               AS recovered_mins
    FROM {_TIMELY_FLIGHTS} AS onward
    JOIN {_TIMELY_FLIGHTS} AS inbound ON inbound.flight_id = onward.inbound_flight_id
    WHERE inbound.is_late AND onward.due_us - inbound.due_us BETWEEN 1 AND {12 * _HOUR_US}
"""

STATUS_BOARD = f"""
    SELECT airport, max(scheduled_at) AS latest_at, count(*) AS flights,
           count(*) FILTER (is_late) AS late_flights,
           sum(late_mins) / count(*) AS avg_delay_per_flight,
           {severity_sql("avg_delay_per_flight")} AS delay_category
    FROM (SELECT * FROM {FLIGHTS} WHERE airport IS NOT NULL AND scheduled_at IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY airport
                                     ORDER BY due_us DESC, flight_id DESC) <= 20)
    GROUP BY airport
"""
