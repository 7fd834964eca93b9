"""DuckDB reference SQL for the data quality queries, over views named after the input tables."""

from itertools import combinations

from onblock.plans.duckdb_sql import (
    SPLIT_LINES,
    fill_measures_sql,
    number_or_zero,
    parse_field_sql,
    union_all_sql,
)
from onblock.schema import (
    CAUSE_COUNTS,
    CAUSE_MINUTES,
    MEASURES,
    SOURCE_SCHEMA,
    SOURCE_COLUMNS,
    STRING,
)


def _numeric_profile_sql(column: str) -> str:
    return f"""
        SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count(x) AS null_count,
               count(*) FILTER (isnan(x)) AS nan_count,
               count(DISTINCT x) FILTER (NOT isnan(x)) AS distinct_count,
               min(x) FILTER (NOT isnan(x)) AS min_value, max(x) FILTER (NOT isnan(x)) AS max_value,
               favg(x) FILTER (NOT isnan(x)) AS mean_value, NULL::INT AS max_length
        FROM (SELECT {column}::DOUBLE AS x FROM monthly_delays)
    """


def _string_profile_sql(column: str) -> str:
    return f"""
        SELECT '{column}', count(*), count(*) - count({column}), 0, count(DISTINCT {column}),
               NULL, NULL, NULL, max(length({column}))::INT
        FROM monthly_delays
    """


COLUMN_PROFILE = union_all_sql(
    (
        _string_profile_sql(column.name)
        if column.dataType == STRING
        else _numeric_profile_sql(column.name)
    )
    for column in SOURCE_SCHEMA
)

_MISSING_PATTERN_EXPR = " || ".join(
    f"CASE WHEN NOT isnan({name}) THEN '0' ELSE '1' END" for name in MEASURES
)
MISSING_PATTERNS = f"""
    SELECT missing_pattern, length(replace(missing_pattern, '0', ''))::INT AS missing_measures,
           count(*) AS row_count, count(*) FILTER (flights > 0) AS rows_with_flights,
           sum(greatest(flights, 0)) AS total_flights, count(DISTINCT carrier) AS carrier_count
    FROM (SELECT carrier, {_MISSING_PATTERN_EXPR} AS missing_pattern, {number_or_zero("arr_flights")} AS flights
          FROM monthly_delays)
    GROUP BY missing_pattern
"""

MEASURE_CORRELATIONS = union_all_sql(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS row_count,
               CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END
                   AS correlation
        FROM monthly_delays WHERE NOT isnan({a}) AND NOT isnan({b})"""
    for a, b in combinations(MEASURES, 2)
)

HEADER_CHECKS = f"""
    WITH files AS (
        SELECT file_name, {list(SOURCE_COLUMNS)} AS expected, count(*) - 1 AS data_lines,
               any_value([lower(trim(field, ' ')) FOR field IN fields]) FILTER (is_header) AS names
        FROM {SPLIT_LINES} GROUP BY file_name
    )
    SELECT file_name,
           CASE WHEN names = expected THEN 'ok'
                WHEN list_sort(names) = list_sort(expected) THEN 'reordered'
                WHEN list_has_any(names, expected) THEN 'changed' ELSE 'missing' END
               AS header_status,
           len(names)::INT AS field_count,
           list_min([i FOR i IN range(1, 23) IF names[i] IS DISTINCT FROM expected[i]])::INT
               AS first_mismatch,
           data_lines
    FROM files
"""

MALFORMED_LINES = rf"""
    SELECT line_id, file_name, line_no, line_text, len(fields)::INT AS field_count,
           CASE WHEN len(fields) < 21 THEN 'too_few_fields'
                WHEN len(fields) > 21 THEN 'too_many_fields'
                WHEN list_bool_or([x <> '' AND (NOT regexp_full_match(x, '[+-]?\d+')
                                                OR try_cast(x AS INT) IS NULL)
                                   FOR x IN fields[1:2]])
                  OR list_bool_or([x NOT IN ('', 'NaN') AND NOT regexp_full_match(
                         x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') FOR x IN fields[7:21]])
                THEN 'bad_number' END AS reason
    FROM {SPLIT_LINES}
    WHERE NOT is_header AND reason IS NOT NULL
"""

_FIELDS_BY_HEADER = ", ".join(
    parse_field_sql(
        f"CASE WHEN places IS NULL THEN {ordinal} ELSE places[{ordinal}] END", column
    )
    for ordinal, column in enumerate(SOURCE_COLUMNS, start=1)
)
RECORDS_BY_HEADER = f"""
    WITH lines AS MATERIALIZED (
        SELECT file_name, line_no, fields, {list(SOURCE_COLUMNS)} AS expected,
               [lower(trim(field, ' ')) FOR field IN fields] AS names,
               len(list_intersect(names, expected)) >= 2 AS starts_layout
        FROM {SPLIT_LINES}
    ), named AS (
        SELECT lines.*, usual, list_position(names, expected[usual]) AS place
        FROM lines, range(1, 22) AS columns(usual) WHERE starts_layout
    ), flanked AS (
        SELECT *,
               coalesce(arg_max(place, usual) OVER leftwards, 0) AS left_place,
               coalesce(arg_max(place - usual, usual) OVER leftwards, 0) AS left_shift,
               coalesce(arg_min(place, usual) OVER rightwards, len(names) + 1) AS right_place,
               coalesce(arg_min(place - usual, usual) OVER rightwards, len(names) - 21)
                   AS right_shift
        FROM named
        WINDOW leftwards AS (PARTITION BY file_name, line_no ORDER BY usual),
               rightwards AS (PARTITION BY file_name, line_no ORDER BY usual DESC)
    ), layouts AS (
        SELECT file_name, line_no,
               list(CASE WHEN list_contains(names[place + 1:], expected[usual]) THEN NULL
                         WHEN place IS NOT NULL THEN place
                         WHEN left_shift = right_shift
                          AND NOT list_has_any(names[left_place + 1:right_place - 1], expected)
                         THEN usual + left_shift END ORDER BY usual) AS places
        FROM flanked GROUP BY file_name, line_no
    )
    SELECT {_FIELDS_BY_HEADER}
    FROM lines ASOF LEFT JOIN layouts USING (file_name, line_no) WHERE NOT starts_layout
"""


def _sum_measures_sql(*measures: str) -> str:
    return "(" + " + ".join(map(number_or_zero, measures)) + ")"


VALIDATED_RECORDS = f"""(
    SELECT *, concat_ws(',',
        CASE WHEN carrier IS NULL OR airport IS NULL OR year IS NULL OR month IS NULL
             THEN 'missing_key' END,
        CASE WHEN month < 1 OR month > 12 THEN 'bad_month' END,
        CASE WHEN {" OR ".join(f"{name} < 0" for name in MEASURES)} THEN 'negative_measure' END,
        CASE WHEN {_sum_measures_sql("arr_del15", "arr_cancelled", "arr_diverted")} > {_sum_measures_sql("arr_flights")}
             THEN 'too_many_outcomes' END,
        CASE WHEN abs({_sum_measures_sql(*CAUSE_MINUTES)} - {_sum_measures_sql("arr_delay")}) > 0.5
             THEN 'minutes_mismatch' END) AS reasons
    FROM monthly_delays
)"""

_RULES = {
    "missing_key": "contains(reasons, 'missing_key')",
    "bad_month": "contains(reasons, 'bad_month')",
    "negative_measure": "contains(reasons, 'negative_measure')",
    "too_many_outcomes": "contains(reasons, 'too_many_outcomes')",
    "minutes_mismatch": "contains(reasons, 'minutes_mismatch')",
    "counts_mismatch": f"abs({_sum_measures_sql(*CAUSE_COUNTS)} - {_sum_measures_sql('arr_del15')}) > 0.055",
    "missing_measure": f"contains({_MISSING_PATTERN_EXPR}, '1')",
    "repeated_key": "key_rows > 1 AND NOT contains(reasons, 'missing_key')",
    "unknown_carrier": "carrier IS NOT NULL AND carrier NOT IN (SELECT carrier FROM carriers)",
    "unknown_airport": "airport IS NOT NULL AND airport NOT IN (SELECT airport FROM airports)",
}
_RULE_COUNTS = union_all_sql(
    f"""SELECT '{rule}' AS rule_name, count(*) AS checked_rows,
               count(*) FILTER ({violation}) AS failed_rows, failed_rows = 0 AS passed FROM records"""
    for rule, violation in _RULES.items()
)
RULE_REPORT = f"""
    WITH records AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY carrier, airport, year, month) AS key_rows
        FROM {VALIDATED_RECORDS}
    )
    {_RULE_COUNTS}
"""

QUARANTINED_RECORDS = f"SELECT * FROM {VALIDATED_RECORDS} WHERE reasons <> ''"

LOAD_VALIDATION_RESULTS = f"""
    SELECT ingested_at, count(*) AS row_count, count(*) FILTER (reasons <> '') AS faulty_rows,
           faulty_rows * 10 <= row_count AS accepted,
           accepted::INT * count(*) FILTER (reasons = '' AND arr_flights > 0) AS published_rows
    FROM {fill_measures_sql(VALIDATED_RECORDS)} GROUP BY ingested_at
"""

_VALUE_EXPRS = {
    name: f"CASE WHEN NOT isnan({name}) THEN {name} END" if name in MEASURES else name
    for name in SOURCE_COLUMNS
}
LOAD_METRICS = union_all_sql(
    f"""SELECT ingested_at, '{metric}' AS metric, '{name}' AS column_name,
               ({aggregate})::DOUBLE AS observed FROM monthly_delays GROUP BY ingested_at"""
    for metric, name, aggregate in [
        ("row_count", "*", "count(*)"),
        *(
            ("null_rate", name, f"1 - count({value}) / count(*)")
            for name, value in _VALUE_EXPRS.items()
        ),
        *(
            (func, name, f"{func}({_VALUE_EXPRS[name]})")
            for name in MEASURES
            for func in ("min", "max")
        ),
    ]
)

UNREPORTED_MONTHS = """
    WITH reported AS (
        SELECT DISTINCT carrier, airport, year::BIGINT AS year, month FROM monthly_delays
        WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL
          AND carrier IS NOT NULL AND airport IS NOT NULL
    ), steps AS (
        SELECT *, lead(year) OVER months AS next_year, lead(month) OVER months AS next_month
        FROM reported WINDOW months AS (PARTITION BY carrier, airport ORDER BY year, month)
    )
    SELECT carrier, airport,
           CASE WHEN month = 12 THEN year * 100 + 101 ELSE year * 100 + month + 1 END AS gap_start,
           CASE WHEN next_month = 1 THEN next_year * 100 - 88
                ELSE next_year * 100 + next_month - 1 END AS gap_end,
           (next_year - year) * 12 + next_month - month - 1 AS months_missing
    FROM steps WHERE months_missing > 0
"""

NAMES_BY_CODE = """
    WITH uses AS (
        SELECT 'carrier' AS dimension, carrier AS code, carrier_name AS label, year, month
        FROM monthly_delays
        UNION ALL
        SELECT 'airport', airport, airport_name, year, month FROM monthly_delays
    ), labels AS (
        SELECT dimension, code, label, count(*) AS row_count,
               min(year::BIGINT * 100 + month) FILTER (month BETWEEN 1 AND 12) AS first_period,
               max(year::BIGINT * 100 + month) FILTER (month BETWEEN 1 AND 12) AS last_period
        FROM uses WHERE code IS NOT NULL AND label IS NOT NULL GROUP BY ALL
    )
    SELECT *, count(*) OVER (PARTITION BY dimension, code) AS label_count,
           row_number() OVER (PARTITION BY dimension, code
                              ORDER BY last_period DESC NULLS LAST, row_count DESC, label) = 1
               AS is_current
    FROM labels
"""

LOAD_LAG_DISTRIBUTION = """
    SELECT months_after, count(*) AS row_count, 100 * max(reached) AS loaded_pct
    FROM (SELECT *, cume_dist() OVER (ORDER BY months_after) AS reached
          FROM (SELECT (year(loaded) - year) * 12 + month(loaded) - month AS months_after
                FROM (SELECT *, make_timestamp(epoch_us(ingested_at)) AS loaded FROM monthly_delays)
                WHERE year IS NOT NULL AND month BETWEEN 1 AND 12))
    GROUP BY months_after
"""

REPORTING_LATENCY = """
    SELECT carrier, count(*) AS flights,
           100 * avg((hours <= 1)::INT) AS within_1h_pct,
           100 * avg((hours <= 6)::INT) AS within_6h_pct,
           100 * avg((hours <= 24)::INT) AS within_24h_pct,
           100 * avg((hours <= 72)::INT) AS within_72h_pct,
           max(hours) AS longest_lag_hours
    FROM (SELECT DISTINCT flight_id, carrier,
                 (epoch_us(reported_at) - epoch_us(scheduled_at)) / 3600e6 AS hours
          FROM flight_arrivals WHERE scheduled_at IS NOT NULL)
    GROUP BY carrier
"""
