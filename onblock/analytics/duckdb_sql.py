"""DuckDB reference queries for the exact reports, run on views named after the input tables."""

from itertools import combinations

from onblock.plans.duckdb_sql import (
    AIRLINE_PERFORMANCE,
    AIRPORT_RANKINGS,
    DOMINANT_CAUSE,
    MEAN_DELAY,
    MEAN_ON_TIME,
    SILVER_ROWS,
    SIX_KPIS,
    TOTAL_FLIGHTS,
    YEARLY_CHANGES,
    gold_sql,
    round_half_up_sql,
    severity_sql,
    union_all_sql,
)
from onblock.schema import CAUSE_MINUTES, CAUSES


def monthly_aggregate_sql(*keys: str) -> str:
    """Build a subquery aggregating Silver by ``keys`` and month, with ``t`` as the month index."""
    return f"""(
        SELECT {", ".join(keys)}, year, month, year::BIGINT * 12 + month AS t,
               year::BIGINT * 100 + month AS period, sum(arr_flights) AS flights,
               sum(arr_del15) AS late, sum(arr_delay) AS mins,
               sum(arr_delay) / sum(arr_flights) AS delay
        FROM {SILVER_ROWS}
        WHERE month BETWEEN 1 AND 12 AND {" AND ".join(f"{k} IS NOT NULL" for k in (*keys, "year"))}
        GROUP BY ALL
    )"""


SERVICE_MONTHS = monthly_aggregate_sql("carrier", "airport")

RECORDS_WITH_LOOKUPS = f"""
    SELECT year, month, s.carrier, s.airport, arr_flights, avg_delay_per_flight,
           city, state_code, region_name, hub_class, carrier_type,
           a.airport IS NOT NULL AS airport_known, c.carrier IS NOT NULL AS carrier_known
    FROM {SILVER_ROWS} AS s
    LEFT JOIN airports AS a ON a.airport = s.airport
    LEFT JOIN carriers AS c ON c.carrier = s.carrier
"""

RECORD_RANKS = f"""
    SELECT carrier, airport, year, month, avg_delay_per_flight,
           rank() OVER (ORDER BY avg_delay_per_flight DESC) AS overall_rank,
           rank() OVER (PARTITION BY carrier ORDER BY avg_delay_per_flight DESC) AS airline_rank,
           100 * cume_dist() OVER (ORDER BY avg_delay_per_flight) AS percentile
    FROM {SILVER_ROWS}
"""

_CAUSE_SUMS = union_all_sql(
    f"SELECT '{name}', sum({name}) FROM {SILVER_ROWS}" for name in CAUSE_MINUTES
)
_WINNERS = union_all_sql(
    f"""SELECT '{finding}' AS finding, subject, figure FROM {candidates}
        WHERE subject IS NOT NULL AND figure IS NOT NULL ORDER BY figure {order}, subject LIMIT 1"""
    for finding, candidates, order in (
        ("best_airline", "airline_delays", "ASC"),
        ("worst_airline", "airline_delays", "DESC"),
        ("best_airport", "airport_delays", "ASC"),
        ("worst_airport", "airport_delays", "DESC"),
        ("worst_year", "year_delays", "DESC"),
        ("biggest_improvement", "year_changes", "ASC"),
        ("biggest_surge", "year_changes", "DESC"),
        ("top_cause", "cause_minutes", "DESC"),
    )
)
HEADLINES = f"""
    WITH trend AS (
        {gold_sql(f"(SELECT * FROM {SILVER_ROWS} WHERE year IS NOT NULL)")["yearly_trends"]}
    ), airline_delays(subject, figure) AS (
        SELECT carrier_name, avg_delay_per_flight FROM ({AIRLINE_PERFORMANCE})
        WHERE carrier IS NOT NULL
    ), airport_delays(subject, figure) AS (
        SELECT airport_name, avg_delay_per_flight FROM ({AIRPORT_RANKINGS})
        WHERE airport IS NOT NULL
    ), year_delays(subject, figure) AS (SELECT year::VARCHAR, avg_delay_per_flight FROM trend),
    year_changes(subject, figure) AS (SELECT year::VARCHAR, yoy_delay_change_pct FROM trend),
    cause_minutes(subject, figure) AS ({_CAUSE_SUMS})
    {_WINNERS}
"""


def _subtotals_sql(keys: tuple[str, ...]) -> str:
    column_types = {"carrier": "VARCHAR", "airport": "VARCHAR", "year": "INT"}
    select_list = ", ".join(
        key if key in keys else f"NULL::{column_types[key]} AS {key}"
        for key in column_types
    )
    return f"""
        SELECT '{",".join(keys) or "all"}' AS grouped_by, {select_list}, count(*) AS row_count, {SIX_KPIS}
        FROM {SILVER_ROWS} GROUP BY ({", ".join(keys)}) HAVING count(*) > 0
    """


KPI_SUBTOTALS = union_all_sql(
    _subtotals_sql(keys)
    for size in range(4)
    for keys in combinations(("carrier", "airport", "year"), size)
)

_YEARLY_CAUSES = union_all_sql(
    f"""SELECT year, '{cause}' AS cause, sum({cause}_delay) AS delay_mins,
               sum({cause}_ct) AS late_flights FROM {SILVER_ROWS} GROUP BY year"""
    for cause in CAUSES
)
CAUSE_TOTALS = f"""
    SELECT *, CASE WHEN late_flights > 0 THEN delay_mins / late_flights END AS mins_per_late_flight,
           CASE WHEN sum(delay_mins) OVER (PARTITION BY year) > 0
                THEN 100 * delay_mins / sum(delay_mins) OVER (PARTITION BY year) END AS share_pct,
           (rank() OVER (PARTITION BY year ORDER BY delay_mins DESC))::INT AS cause_rank
    FROM ({_YEARLY_CAUSES})
"""

_MEASURED = ", ".join(
    f"100 * sum({cause}_delay) FILTER (arr_delay > 0) / total_delay_mins AS pct_{cause}"
    for cause in CAUSES
)
MEASURED_CAUSE_SHARES = f"""
    SELECT carrier_name, count(*) FILTER (arr_delay <= 0) AS rows_without_delay,
           coalesce(sum(arr_delay) FILTER (arr_delay > 0), 0) AS total_delay_mins, {_MEASURED},
           coalesce(sum(arr_delay - {" - ".join(CAUSE_MINUTES)}) FILTER (arr_delay > 0), 0)
               AS unexplained_mins
    FROM {SILVER_ROWS} GROUP BY carrier_name
"""

WEIGHTED_RANKING = f"""
    SELECT *, (rank() OVER (ORDER BY weighted_delay))::INT AS weighted_rank,
           (rank() OVER (ORDER BY avg_delay_per_flight))::INT AS performance_rank,
           performance_rank - weighted_rank AS places_gained
    FROM (SELECT carrier, carrier_name, sum(arr_flights) AS total_flights,
                 sum(arr_delay) / total_flights AS weighted_delay,
                 100 * sum(arr_del15) / total_flights AS late_pct,
                 100 * sum(arr_cancelled) / total_flights AS cancelled_pct,
                 100 * sum(arr_diverted) / total_flights AS diverted_pct, {MEAN_DELAY}
          FROM {SILVER_ROWS} GROUP BY carrier, carrier_name)
"""

RANKING_BY_YEAR = f"""
    WITH ranked AS (
        SELECT *, (rank() OVER (PARTITION BY year ORDER BY avg_delay_per_flight))::INT
                      AS performance_rank
        FROM (SELECT year, carrier, {TOTAL_FLIGHTS}, {MEAN_DELAY} FROM {SILVER_ROWS}
              WHERE year IS NOT NULL AND carrier IS NOT NULL GROUP BY year, carrier)
    )
    SELECT this.*, earlier.performance_rank AS previous_rank,
           earlier.performance_rank - this.performance_rank AS places_gained
    FROM ranked AS this
    LEFT JOIN ranked AS earlier
           ON earlier.carrier = this.carrier AND earlier.year = this.year::BIGINT - 1
"""

AIRLINE_MONTHS = f"""
    WITH cells AS {monthly_aggregate_sql("carrier")}
    SELECT this.carrier, this.year, this.month,
           this.flights AS total_flights, this.delay AS delay_per_flight,
           max(other.delay) FILTER (other.t = this.t - 1) AS prev_month_delay,
           max(other.delay) FILTER (other.t = this.t - 12) AS prev_year_delay,
           sum(other.mins) FILTER (other.year = this.year)
               / sum(other.flights) FILTER (other.year = this.year) AS ytd_delay
    FROM cells AS this
    JOIN cells AS other ON other.carrier = this.carrier AND other.t BETWEEN this.t - 12 AND this.t
    GROUP BY 1, 2, 3, 4, 5
"""

TOP_DELAY_AIRPORTS = f"""
    SELECT carrier, airport,
           (row_number() OVER (PARTITION BY carrier ORDER BY mins DESC, airport))::INT AS place,
           flights AS total_flights, mins AS total_delay_mins, mins / flights AS delay_per_flight,
           CASE WHEN sum(mins) OVER (PARTITION BY carrier) > 0
                THEN mins / sum(mins) OVER (PARTITION BY carrier) END AS share_of_airline_delay
    FROM (SELECT carrier, airport, sum(arr_flights) AS flights, sum(arr_delay) AS mins
          FROM {SILVER_ROWS} WHERE carrier IS NOT NULL AND airport IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 3
"""

AIRPORT_PEER_COMPARISON = f"""
    SELECT carrier, count(*) AS compared_cells,
           count(*) FILTER (delay < peer_delay) AS better_cells,
           sum(flights) AS total_flights, sum(mins) AS actual_mins,
           sum(flights * peer_delay) AS expected_mins,
           CASE WHEN expected_mins > 0 THEN actual_mins / expected_mins END AS delay_ratio
    FROM (SELECT *, sum(mins) OVER peers / sum(flights) OVER peers AS peer_delay
          FROM {SERVICE_MONTHS}
          WINDOW peers AS (PARTITION BY airport, t ROWS BETWEEN UNBOUNDED PRECEDING
                           AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))
    WHERE peer_delay IS NOT NULL GROUP BY carrier
"""

CHANGE_BY_AIRLINE = f"""
    WITH yearly AS (
        SELECT year::BIGINT AS year, carrier, sum(arr_delay) / sum(arr_flights) AS d,
               sum(arr_flights) / sum(sum(arr_flights)) OVER (PARTITION BY year) AS s
        FROM {SILVER_ROWS} WHERE year IS NOT NULL AND carrier IS NOT NULL GROUP BY year, carrier
    )
    SELECT year::INT AS year, carrier,
           coalesce(earlier.s, 0) AS share_before, coalesce(later.s, 0) AS share_after,
           coalesce(earlier.d, later.d) AS delay_before,
           coalesce(later.d, earlier.d) AS delay_after,
           (delay_after - delay_before) * (share_before + share_after) / 2 AS rate_effect,
           (share_after - share_before) * (delay_before + delay_after) / 2 AS mix_effect
    FROM yearly AS later
    FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM yearly) AS earlier USING (year, carrier)
    WHERE year IN (SELECT year FROM yearly INTERSECT SELECT year + 1 FROM yearly)
"""

RANKING_BY_NORMALIZED_CARRIER = f"""
    WITH coded AS (
        SELECT * REPLACE (upper(trim(carrier, ' ')) AS carrier) FROM {SILVER_ROWS}
        WHERE carrier IS NOT NULL
    ), current_names AS (
        SELECT DISTINCT ON (carrier) carrier, carrier_name AS current_name
        FROM coded WHERE carrier_name IS NOT NULL GROUP BY carrier, carrier_name
        ORDER BY max(year::BIGINT * 12 + month) FILTER (month BETWEEN 1 AND 12) DESC NULLS LAST,
                 count(*) DESC, carrier_name
    ), renamed AS (
        SELECT * REPLACE (current_name AS carrier_name)
        FROM coded LEFT JOIN current_names USING (carrier)
    )
    {gold_sql("renamed")["airline_performance"]}
"""

RANKING_AFTER_MERGERS = f"""
    WITH RECURSIVE buyers(carrier, buyer) AS (
        SELECT carrier, merged_into FROM carriers WHERE merged_into IS NOT NULL
        UNION
        SELECT buyers.carrier, merged_into FROM buyers JOIN carriers ON carriers.carrier = buyer
        WHERE merged_into IS NOT NULL
    ), owners AS (
        SELECT * FROM buyers
        WHERE buyer NOT IN (SELECT carrier FROM carriers WHERE merged_into IS NOT NULL)
    ), totals AS (
        SELECT coalesce(buyer, carrier) AS owner_code, count(DISTINCT carrier) AS member_count,
               {TOTAL_FLIGHTS}, {MEAN_DELAY}
        FROM {SILVER_ROWS} LEFT JOIN owners USING (carrier)
        WHERE carrier IS NOT NULL GROUP BY 1
    )
    SELECT owner_code, carrier_name AS owner_name, member_count,
           total_flights, avg_delay_per_flight,
           (rank() OVER (ORDER BY avg_delay_per_flight))::INT AS performance_rank
    FROM totals LEFT JOIN carriers ON carrier = owner_code
"""

RANKING_BY_REGION = f"""
    WITH located AS (
        SELECT airport, airports.airport_name, region_name, arr_flights, avg_delay_per_flight
        FROM {SILVER_ROWS} LEFT JOIN airports USING (airport) WHERE airport IS NOT NULL
    )
    SELECT major.*, regions.avg_delay_per_flight AS region_avg_delay,
           (dense_rank() OVER (PARTITION BY major.region_name
                               ORDER BY major.avg_delay_per_flight DESC))::INT AS rank_in_region
    FROM (SELECT airport, airport_name, region_name, {TOTAL_FLIGHTS}, {MEAN_DELAY}
          FROM located GROUP BY 1, 2, 3 HAVING sum(arr_flights) >= 50000) AS major
    JOIN (SELECT region_name, {MEAN_DELAY} FROM located GROUP BY 1) AS regions
      ON regions.region_name IS NOT DISTINCT FROM major.region_name
"""

AIRPORT_YEARS = f"""
    SELECT *, lag(year) OVER years AS previous_year, {YEARLY_CHANGES}
    FROM (SELECT airport, year, {TOTAL_FLIGHTS}, {MEAN_DELAY}, {MEAN_ON_TIME} FROM {SILVER_ROWS}
          WHERE airport IS NOT NULL AND year IS NOT NULL GROUP BY airport, year)
    WINDOW years AS (PARTITION BY airport ORDER BY year)
"""

SEASONALITY = f"""
    SELECT airport, month, flights AS total_flights, mins / flights AS delay_per_flight,
           100 * cancelled / flights AS cancelled_pct,
           CASE WHEN sum(mins) OVER whole > 0
                THEN delay_per_flight / (sum(mins) OVER whole / sum(flights) OVER whole) END
               AS seasonal_index,
           row_number() OVER (PARTITION BY airport ORDER BY mins / flights DESC, month) = 1
               AS is_peak
    FROM (SELECT airport, month, sum(arr_flights) AS flights, sum(arr_delay) AS mins,
                 sum(arr_cancelled) AS cancelled
          FROM {SILVER_ROWS} WHERE airport IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY ALL)
    WINDOW whole AS (PARTITION BY airport)
"""

TRAFFIC_RECOVERY = f"""
    WITH cells AS {monthly_aggregate_sql("airport")},
    baseline AS (SELECT airport, month, flights AS usual FROM cells WHERE year = 2019),
    troughs AS (
        SELECT airport, sum(usual) OVER (PARTITION BY airport) AS baseline_flights,
               202000::BIGINT + month AS trough_period, 2020 * 12 + month AS trough_t,
               coalesce(flights, 0) / usual AS trough_ratio
        FROM baseline LEFT JOIN (SELECT * FROM cells WHERE year = 2020) USING (airport, month)
        QUALIFY row_number() OVER (PARTITION BY airport ORDER BY trough_ratio, month) = 1
    ), recovered AS (
        SELECT airport, t, period FROM cells JOIN baseline USING (airport, month)
        WHERE flights / usual >= 0.9
    )
    SELECT troughs.airport, baseline_flights, trough_period, trough_ratio,
           min(period) AS recovery_period, min(t - trough_t) AS months_to_recover
    FROM troughs LEFT JOIN recovered ON recovered.airport = troughs.airport AND t > trough_t
    GROUP BY ALL
"""

TRAILING_YEAR = f"""
    WITH cells AS {SERVICE_MONTHS}
    SELECT carrier, airport, this.year, this.month, count(*)::INT AS months_present,
           this.delay AS delay_per_flight, sum(other.flights) AS rolling_flights,
           sum(other.mins) / rolling_flights AS rolling_delay,
           100 * (rolling_flights - sum(other.late)) / rolling_flights AS rolling_on_time_pct
    FROM cells AS this JOIN cells AS other USING (carrier, airport)
    WHERE other.t BETWEEN this.t - 11 AND this.t
    GROUP BY carrier, airport, this.year, this.month, this.delay
"""

HIGH_DELAY_STREAKS = f"""
    WITH high AS (
        SELECT *, lag(t) OVER (PARTITION BY carrier, airport ORDER BY t) IS DISTINCT FROM t - 1
                      AS starts
        FROM {SERVICE_MONTHS} WHERE delay >= 20
    )
    SELECT carrier, airport, start_period, max(period) AS end_period,
           count(*)::INT AS streak_months,
           sum(flights) AS total_flights, sum(mins) AS total_delay_mins, max(delay) AS peak_delay
    FROM (SELECT *, max(period) FILTER (starts) OVER (PARTITION BY carrier, airport ORDER BY t)
                        AS start_period FROM high)
    GROUP BY ALL HAVING count(*) >= 3
"""

BAND_TRANSITIONS = f"""
    WITH banded AS (SELECT *, {severity_sql(round_half_up_sql("delay"))} AS band FROM {SERVICE_MONTHS})
    SELECT carrier, earlier.band AS from_category, later.band AS to_category,
           count(*) AS transitions,
           count(*) / sum(count(*)) OVER (PARTITION BY carrier, earlier.band) AS probability
    FROM banded AS earlier JOIN banded AS later USING (carrier, airport)
    WHERE later.t = earlier.t + 1
    GROUP BY carrier, earlier.band, later.band
"""

OUTLIER_MONTHS = f"""
    WITH cells AS {SERVICE_MONTHS},
    medians AS (
        SELECT carrier, airport, median(delay) AS median_delay FROM cells
        GROUP BY ALL HAVING count(*) >= 12
    ), deviations AS (
        SELECT carrier, airport, median_delay,
               median(abs(delay - median_delay)) AS typical_deviation
        FROM cells JOIN medians USING (carrier, airport) GROUP BY ALL
    )
    SELECT carrier, airport, year, month, delay AS delay_per_flight,
           median_delay, typical_deviation,
           (delay - median_delay) / (1.4826 * typical_deviation) AS outlier_score
    FROM cells JOIN deviations USING (carrier, airport)
    WHERE typical_deviation > 0 AND abs(outlier_score) > 3.5
"""

DELAY_ROOT_CAUSES = f"""
    WITH RECURSIVE flights AS (SELECT DISTINCT * FROM flight_arrivals),
    knock_ons AS (
        SELECT * FROM flights
        WHERE late_aircraft_delay > 0 AND inbound_flight_id IN (SELECT flight_id FROM flights)
    ), traced(flight_id, root_flight_id, hops) AS (
        SELECT flight_id, inbound_flight_id, 1 FROM knock_ons
        WHERE inbound_flight_id NOT IN (SELECT flight_id FROM knock_ons)
        UNION ALL
        SELECT knock_ons.flight_id, root_flight_id, hops + 1
        FROM knock_ons JOIN traced ON inbound_flight_id = traced.flight_id
    ), roots AS (
        SELECT flight_id AS root_flight_id, airport AS root_airport,
               CASE WHEN {" OR ".join(f"{name} > 0" for name in CAUSE_MINUTES)}
                    THEN {DOMINANT_CAUSE} ELSE 'Unknown' END AS root_cause
        FROM flights
    )
    SELECT flight_id, late_aircraft_delay, root_flight_id, hops, root_airport, root_cause
    FROM knock_ons LEFT JOIN traced USING (flight_id) LEFT JOIN roots USING (root_flight_id)
"""
