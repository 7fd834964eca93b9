"""DuckDB reference SQL for the medallion queries, over views named after the input tables.

The formulas are implemented independently of the Spark jobs: rounding uses decimals and averaging
uses integer arithmetic. The tests compare the two implementations. The reference SQL in other
packages reuses these fragments.
"""

from collections.abc import Iterable

from onblock.schema import (
    AIRLINE_COLUMNS,
    AIRPORT_COLUMNS,
    MEASURES,
    SILVER_SCHEMA,
    SOURCE_SCHEMA,
    SOURCE_COLUMNS,
)


def round_half_up_sql(expr: str, scale: int = 2) -> str:
    """Build SQL that rounds a double's shortest decimal representation, ties away from zero."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), {scale})::DOUBLE"


def exact_mean_sql(expr: str) -> str:
    """Build SQL for the two-decimal mean of two-decimal values, without floating-point error."""
    total = f"sum(round(({expr}) * 100)::HUGEINT)"
    return f"(sign({total}) * ((2 * abs({total}) + count(*)) // (2 * count(*))))::DOUBLE / 100"


def number_or_zero(measure: str) -> str:
    """Build SQL that replaces a null or NaN measure with 0."""
    return f"CASE WHEN NOT isnan({measure}) THEN {measure} ELSE 0 END"


def utc_midnight_sql(day: str) -> str:
    """Build a timestamp literal for midnight UTC at the start of ``day``."""
    return f"TIMESTAMPTZ '{day} 00:00:00+00'"


def union_all_sql(queries: Iterable[str]) -> str:
    """Combine queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"SELECT * FROM ({query})" for query in queries)


def severity_sql(delay: str) -> str:
    """Build SQL that buckets delay per flight into severity categories."""
    return f"""CASE WHEN {delay} < 10 THEN 'Low' WHEN {delay} < 20 THEN 'Medium'
                    WHEN {delay} < 30 THEN 'High' ELSE 'Severe' END"""


_CAUSE_MINUTES = (
    "[late_aircraft_delay, carrier_delay, nas_delay, weather_delay, security_delay]"
)
DOMINANT_CAUSE = f"""['Late Aircraft', 'Carrier', 'NAS', 'Weather', 'Security'][
    list_position({_CAUSE_MINUTES}, list_max({_CAUSE_MINUTES}))]"""


def fill_measures_sql(relation: str) -> str:
    """Build a subquery that replaces null and NaN measures in ``relation`` with 0."""
    replacements = ", ".join(
        f"{number_or_zero(measure)} AS {measure}" for measure in MEASURES
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {relation})"


def silver_sql(relation: str) -> str:
    """Build a subquery that derives Silver rows from the records in ``relation``."""
    shares = ", ".join(
        f"""CASE WHEN arr_delay > 0 THEN {round_half_up_sql(f"{cause}_delay / arr_delay * 100")}
                 ELSE 0 END AS pct_{cause}_delay"""
        for cause in ("carrier", "weather", "nas", "late_aircraft")
    )
    return f"""(
        SELECT *,
               {round_half_up_sql("(arr_flights - arr_del15) / arr_flights * 100")} AS on_time_pct,
               {round_half_up_sql("arr_cancelled / arr_flights * 100")} AS cancellation_rate,
               {round_half_up_sql("arr_delay / arr_flights")} AS avg_delay_per_flight,
               {severity_sql("avg_delay_per_flight")} AS delay_category,
               {DOMINANT_CAUSE} AS dominant_cause,
               {shares}
        FROM {fill_measures_sql(relation)}
        WHERE arr_flights > 0
    )"""


SILVER_ROWS = silver_sql("monthly_delays")

TOTAL_FLIGHTS = f"{round_half_up_sql('sum(arr_flights)', 0)} AS total_flights"
TOTAL_DELAY = f"{round_half_up_sql('sum(arr_delay)', 0)} AS total_delay_mins"
TOTAL_CANCELLED = f"{round_half_up_sql('sum(arr_cancelled)', 0)} AS total_cancellations"
MEAN_DELAY = f"{exact_mean_sql('avg_delay_per_flight')} AS avg_delay_per_flight"
MEAN_ON_TIME = f"{exact_mean_sql('on_time_pct')} AS avg_on_time_pct"
MEAN_CANCELLED = f"{exact_mean_sql('cancellation_rate')} AS avg_cancellation_rate"
SIX_KPIS = f"""{TOTAL_FLIGHTS}, {TOTAL_DELAY}, {TOTAL_CANCELLED},
               {MEAN_DELAY}, {MEAN_ON_TIME}, {MEAN_CANCELLED}"""

YEARLY_CHANGES = f"""
    {round_half_up_sql('''(avg_delay_per_flight - lag(avg_delay_per_flight) OVER years)
                      / nullif(lag(avg_delay_per_flight) OVER years, 0) * 100''')}
        AS yoy_delay_change_pct,
    {round_half_up_sql("avg_on_time_pct - lag(avg_on_time_pct) OVER years")} AS yoy_on_time_change
"""


def gold_sql(silver: str) -> dict[str, str]:
    """Build the four Gold queries over a Silver relation, keyed by table name."""
    share_sum = "pct_carrier_delay + pct_weather_delay + pct_nas_delay + pct_late_aircraft_delay"
    return {
        "airline_performance": f"""
            SELECT *, (rank() OVER (ORDER BY avg_delay_per_flight))::INT AS performance_rank
            FROM (SELECT carrier, carrier_name, {SIX_KPIS} FROM {silver} GROUP BY 1, 2)
        """,
        "delay_causes": f"""
            SELECT carrier_name, {TOTAL_DELAY},
                   {exact_mean_sql("pct_carrier_delay")} AS avg_pct_carrier,
                   {exact_mean_sql("pct_weather_delay")} AS avg_pct_weather,
                   {exact_mean_sql("pct_nas_delay")} AS avg_pct_nas,
                   {exact_mean_sql("pct_late_aircraft_delay")} AS avg_pct_late_aircraft,
                   {exact_mean_sql(f"100 - ({share_sum})")} AS avg_pct_security
            FROM {silver} GROUP BY 1
        """,
        "airport_rankings": f"""
            SELECT *, (dense_rank() OVER (ORDER BY avg_delay_per_flight DESC))::INT AS delay_rank
            FROM (SELECT airport, airport_name, {SIX_KPIS} FROM {silver}
                  GROUP BY 1, 2 HAVING sum(arr_flights) >= 50000)
        """,
        "yearly_trends": f"""
            SELECT *, {YEARLY_CHANGES}
            FROM (SELECT year, {TOTAL_FLIGHTS}, {TOTAL_CANCELLED}, {TOTAL_DELAY},
                         {MEAN_DELAY}, {MEAN_ON_TIME}, {MEAN_CANCELLED}
                  FROM {silver} GROUP BY 1)
            WINDOW years AS (ORDER BY year NULLS FIRST)
        """,
    }


def control_totals_sql(relation: str, keys: str) -> str:
    """Build a query that aggregates row count, flights and delay minutes by ``keys``."""
    return f"""
        SELECT {keys}, count(*) AS row_count,
               sum({number_or_zero("arr_flights")}) AS total_flights,
               sum({number_or_zero("arr_delay")}) AS total_delay_mins
        FROM {relation} GROUP BY ALL
    """


SPLIT_LINES = """(
    SELECT *,
           line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           [regexp_replace(field, '^"(.*)"$', '\\1')
            FOR field IN regexp_extract_all(line_text || ',', '((?:"[^"]*"|[^,])*),', 1)] AS fields
    FROM delay_csv_lines
    WHERE NOT regexp_full_match(line_text, ' *')
)"""


def parse_field_sql(position: int | str, column: str) -> str:
    """Build SQL that parses ``fields[position]`` (1-based) of `SPLIT_LINES` as a source column."""
    text = f"nullif(fields[{position}], '')"
    if column in (*AIRLINE_COLUMNS, *AIRPORT_COLUMNS):
        return f"{text} AS {column}"
    if column in MEASURES:
        is_numeric = f"regexp_full_match({text}, 'NaN|[-+.eE0-9]+')"
        return f"CASE WHEN {is_numeric} THEN try_cast({text} AS DOUBLE) END AS {column}"
    return f"try_cast(nullif(regexp_extract({text}, '^[+-]?[0-9]+$'), '') AS INT) AS {column}"


_PARSED_FIELDS = ", ".join(
    parse_field_sql(*field) for field in enumerate(SOURCE_COLUMNS, start=1)
)
PARSED_LINES = (
    f"(SELECT file_name, {_PARSED_FIELDS} FROM {SPLIT_LINES} WHERE NOT is_header)"
)

INGESTED_RECORDS = f"SELECT * EXCLUDE (file_name) FROM {PARSED_LINES}"

ENRICHED_RECORDS = f"SELECT * FROM {SILVER_ROWS}"

_GOLD = gold_sql(SILVER_ROWS)
AIRLINE_PERFORMANCE = _GOLD["airline_performance"]
DELAY_CAUSES = _GOLD["delay_causes"]
AIRPORT_RANKINGS = _GOLD["airport_rankings"]
YEARLY_TRENDS = _GOLD["yearly_trends"]

GOLD_MANIFEST = union_all_sql(f"""SELECT '{name}' AS table_name, count(*) AS row_count,
               {7 if name == "delay_causes" else 9} AS column_count,
               coalesce(sum(total_delay_mins), 0) AS total_delay_mins
        FROM ({query})""" for name, query in _GOLD.items())

_RECENT_GOLD = gold_sql(f"(SELECT * FROM {SILVER_ROWS} WHERE year IN (2022, 2023))")
RECENT_AIRLINE_PERFORMANCE = _RECENT_GOLD["airline_performance"]

# Per Gold table: the long-format code, label and year expressions, and the table's key columns.
_UNPIVOT_KEYS = {
    "airline_performance": (
        "carrier, carrier_name, NULL::INT",
        "carrier, carrier_name",
    ),
    "delay_causes": ("NULL, carrier_name, NULL", "carrier_name"),
    "airport_rankings": ("airport, airport_name, NULL", "airport, airport_name"),
    "yearly_trends": ("NULL, NULL, year", "year"),
}


def gold_metrics_sql(silver: str) -> str:
    """Build a query that derives the four Gold tables from ``silver`` and unpivots them."""
    metrics = union_all_sql(
        f"""SELECT '{name}', {_UNPIVOT_KEYS[name][0]}, metric, metric_value
            FROM ({query}) UNPIVOT INCLUDE NULLS (
                metric_value FOR metric IN (COLUMNS(* EXCLUDE ({_UNPIVOT_KEYS[name][1]}))))"""
        for name, query in gold_sql("silver").items()
    )
    return f"""
        WITH silver AS MATERIALIZED {silver}
        SELECT * FROM ({metrics}) AS metrics(table_name, code, label, year, metric, metric_value)
    """


GOLD_METRICS_OF_EXPORTS = gold_metrics_sql(silver_sql(PARSED_LINES))


def _layer_sizes_sql(run_no: int, bronze: str, silver: str) -> str:
    airlines = f"({gold_sql(silver)['airline_performance']})"
    layers = [
        ("bronze", bronze, "arr_flights"),
        ("silver", silver, "arr_flights"),
        ("gold", airlines, "total_flights"),
    ]
    return union_all_sql(
        f"""SELECT {run_no} AS run_no, '{layer}' AS layer, count(*) AS row_count,
                   coalesce(sum({number_or_zero(flights_col)}), 0) AS total_flights FROM {relation}"""
        for layer, relation, flights_col in layers
    )


LAYER_SIZES_BY_RUN = f"""
    WITH exported AS MATERIALIZED {PARSED_LINES},
    first_silver AS MATERIALIZED {SILVER_ROWS},
    exported_silver AS MATERIALIZED {silver_sql("exported")},
    last_silver AS (
        SELECT * FROM exported_silver
        UNION ALL BY NAME
        SELECT * FROM first_silver AS kept
        WHERE NOT EXISTS (SELECT 1 FROM exported_silver WHERE year IS NOT DISTINCT FROM kept.year)
    )
    {_layer_sizes_sql(1, "monthly_delays", "first_silver")}
    UNION ALL {_layer_sizes_sql(2, "exported", "first_silver")}
    UNION ALL {_layer_sizes_sql(3, "exported", "last_silver")}
"""

YEARS_AFTER_OVERWRITE = f"""
    WITH stored AS (
        SELECT 'years' AS write_mode, * FROM {SILVER_ROWS}
        WHERE year >= 2021 OR ingested_at < {utc_midnight_sql("2021-05-01")}
        UNION ALL
        SELECT 'full', * FROM {SILVER_ROWS} WHERE year >= 2021
    )
    {control_totals_sql("stored", "write_mode, year")}
"""

ROW_COUNT_AUDIT = f"""
    SELECT count(*) AS rows_in,
           count(*) FILTER (fate = 'missing') AS removed_missing,
           count(*) FILTER (fate = 'zero') AS removed_zero,
           count(*) FILTER (fate = 'negative') AS removed_negative,
           count(*) FILTER (fate <> 'kept') AS rows_removed,
           count(*) FILTER (fate = 'kept') AS rows_out,
           coalesce(sum({number_or_zero("arr_delay")}) FILTER (fate <> 'kept'), 0)
               AS removed_delay_mins
    FROM (SELECT arr_delay,
                 CASE WHEN arr_flights IS NULL OR isnan(arr_flights) THEN 'missing'
                      WHEN arr_flights = 0 THEN 'zero'
                      WHEN arr_flights < 0 THEN 'negative' ELSE 'kept' END AS fate
          FROM monthly_delays)
"""

_COLUMN_COUNTS = union_all_sql(
    f"""SELECT '{layer}' AS layer, '{field.name}' AS column_name,
               '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
               count(*) FILTER ({field.name} IS NULL) AS null_count FROM {layer}"""
    for layer, fields in (
        ("bronze", [*SOURCE_SCHEMA, SILVER_SCHEMA["ingested_at"]]),
        ("silver", SILVER_SCHEMA),
    )
    for field in fields
)
LAYER_COLUMNS = f"""
    WITH bronze AS (SELECT * FROM monthly_delays),
    silver AS MATERIALIZED (SELECT *, now() AS processed_at FROM {SILVER_ROWS})
    {_COLUMN_COUNTS}
"""

RECONCILED_YEARS = f"""
    SELECT year, count(*) AS bronze_rows, count(*) FILTER (in_silver) AS silver_rows,
           sum(arr_flights) AS bronze_flights,
           coalesce(sum(arr_flights) FILTER (in_silver), 0) AS silver_flights,
           {round_half_up_sql("coalesce(sum(arr_flights) FILTER (in_gold), 0)", 0)} AS gold_flights,
           sum(arr_delay) AS bronze_delay_mins,
           coalesce(sum(arr_delay) FILTER (in_silver), 0) AS silver_delay_mins,
           {round_half_up_sql("coalesce(sum(arr_delay) FILTER (in_gold), 0)", 0)} AS gold_delay_mins,
           CASE WHEN NOT bool_and(in_silver) THEN 'silver_differs'
                WHEN abs(gold_flights - silver_flights) > 0.5
                  OR abs(gold_delay_mins - silver_delay_mins) > 0.5 THEN 'gold_differs'
                ELSE 'ok' END AS status
    FROM (SELECT *, ingested_at < {utc_midnight_sql("2023-01-01")} AS in_silver,
                 ingested_at < {utc_midnight_sql("2021-01-01")} AS in_gold FROM {SILVER_ROWS})
    GROUP BY year
"""

SEVERITY_BY_CAUSE = f"""
    SELECT year, delay_category, dominant_cause, count(*) AS row_count,
           sum(arr_flights) AS total_flights, count(*) / any_value(year_rows) AS share_of_year
    FROM (SELECT *, count(*) OVER (PARTITION BY year) AS year_rows FROM {SILVER_ROWS})
    GROUP BY ALL
"""

WORST_AIRPORTS = f"""
    SELECT delay_rank, airport, airport_name, avg_delay_per_flight, avg_on_time_pct, total_flights
    FROM ({AIRPORT_RANKINGS})
    ORDER BY delay_rank, airport NULLS FIRST, airport_name NULLS FIRST LIMIT 20
"""

BEST_AIRPORTS = f"""
    SELECT delay_rank, airport, airport_name, avg_delay_per_flight, avg_on_time_pct
    FROM ({AIRPORT_RANKINGS})
    ORDER BY delay_rank DESC, airport NULLS FIRST, airport_name NULLS FIRST LIMIT 10
"""

BEST_AIRLINES = f"""
    SELECT performance_rank, carrier_name, avg_delay_per_flight, avg_on_time_pct,
           avg_cancellation_rate, total_flights
    FROM ({AIRLINE_PERFORMANCE})
    ORDER BY performance_rank, carrier NULLS FIRST, carrier_name NULLS FIRST LIMIT 21
"""

MOST_DELAY_MINUTES = f"""
    SELECT * FROM ({DELAY_CAUSES})
    ORDER BY total_delay_mins DESC, carrier_name NULLS FIRST LIMIT 21
"""

FIRST_YEARS = f"""
    SELECT year, total_flights, avg_delay_per_flight, avg_on_time_pct,
           yoy_delay_change_pct, yoy_on_time_change
    FROM ({YEARLY_TRENDS}) ORDER BY year NULLS FIRST LIMIT 11
"""

MOST_DELAYED_RECORDS = f"""
    SELECT carrier_name, airport, month, arr_flights, avg_delay_per_flight, delay_category,
           dominant_cause, pct_carrier_delay, pct_weather_delay, pct_late_aircraft_delay
    FROM {SILVER_ROWS}
    ORDER BY 5 DESC, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4, 6, 7, 8, 9, 10 LIMIT 5
"""
