"""Small edge-case input tables with ties, missing data, duplicates and boundary values.

All of the data is synthetic, and much of it is intentionally malformed.
"""

from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from onblock import schema
from tests.samples import (
    HEADER,
    NAN,
    make_arrow_table,
    make_csv_line,
    make_flight,
    make_archived_lines,
    make_record,
    make_revision,
    utc,
)

SCHEMAS = {
    "monthly_delays": schema.BRONZE_SCHEMA,
    "delay_csv_lines": schema.CSV_LINES_SCHEMA,
    "delay_revisions": schema.REVISIONS_SCHEMA,
    "flight_arrivals": schema.ARRIVALS_SCHEMA,
    "airports": schema.AIRPORTS_SCHEMA,
    "carriers": schema.CARRIERS_SCHEMA,
}

CARRIERS = ["AA", "AA", "BB", "CC", "DD", "L1", "L2", "aa", "AA ", "", None]
AIRPORTS = ["NOR", "NOR", "SUD", "OST", "nor", "", None]

# The last two sort in opposite orders by code point and by UTF-16 code unit.
NAMES = [
    "Alder Air",
    "Alder Air",
    "alder air ",
    "Bjørk, Inc.",
    "",
    None,
    "Ａ",
    "\U0001d400",
]


def write_tables(folder: Path, rows_by_table: dict[str, list[dict]]) -> Path:
    """Write the six input tables as Parquet; tables missing from ``rows_by_table`` are empty."""
    for name, table_schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(table_schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return folder


def make_edge_case_rows() -> dict[str, list[dict]]:
    rng = Random(7)
    acquirers = {
        "AA": None,
        "BB": "AA",
        "CC": "BB",
        "DD": "ZZ",
        "L1": "L2",
        "L2": "L1",
        "": "L1",
    }
    regions = {"NOR": "North", "SUD": "North", "OST": None, "IDLE": "West"}
    return {
        "monthly_delays": _make_records(rng),
        "delay_csv_lines": make_archived_lines(_make_exports()),
        "delay_revisions": _make_revisions(rng),
        "flight_arrivals": _make_flights(rng),
        "airports": [
            {"airport": code, "region_name": name} for code, name in regions.items()
        ],
        "carriers": [
            {"carrier": code, "carrier_name": f"{code} Air", "merged_into": acquirer}
            for code, acquirer in acquirers.items()
        ],
    }


def _make_dirty_record(rng: Random) -> dict:
    measure_values = [None, NAN, -0.0, -5.0, 100.0, 100.0, 1999.0]
    return {
        "year": rng.choice([None, 2016, 2019, 2020, 2021, 2022, 2023]),
        "month": rng.choice([None, 0, 1, 1, 2, 3, 12, 12, 13]),
        "carrier": rng.choice(CARRIERS),
        "carrier_name": rng.choice(NAMES),
        "airport": rng.choice(AIRPORTS),
        "airport_name": rng.choice(NAMES),
        "arr_flights": rng.choice(
            [None, NAN, 0.0, -1.0, 8.0, 200.0, 200.0, 25_000.0, 50_000.0]
        ),
        "arr_delay": rng.choice([*measure_values, 0.0, 1200.0, 4000.0, 5999.0]),
        **{
            name: rng.choice(measure_values)
            for name in rng.sample(schema.MEASURES[1:], 2)
        },
    }


def _make_records(rng: Random) -> list[dict]:
    ingestion_times = [
        utc(2016, 5),
        utc(2019),
        utc(2021, 5),
        utc(2022),
        utc(2023, 6),
        utc(2024, 2),
    ]
    dirty_records = [
        make_record(**_make_dirty_record(rng), ingested_at=rng.choice(ingestion_times))
        for _ in range(400)
    ]
    delays = [900.0, 2000.0, 2000.0, 2100.0, 3000.0, 50_000.0]
    monthly_series = [
        make_record(
            airport=airport, year=year, month=month, arr_delay=rng.choice(delays)
        )
        for airport in ("WES", "ALT")
        for year in range(2019, 2024)
        for month in range(1, 13)
        if rng.random() < 0.85
    ]
    zero_delay_record = make_record(year=2015, arr_delay=0.0, carrier_delay=0.0)
    return [
        *dirty_records,
        *dirty_records[:20],
        *monthly_series,
        zero_delay_record,
        *[make_record()] * 250,
    ]


def _make_revisions(rng: Random) -> list[dict]:
    change_types = ["upsert", "upsert", "upsert", "delete", "delete", "UPSERT", None]
    changes = [*(_make_dirty_record(rng) for _ in range(150)), *[{}] * 70]
    revisions = [
        make_revision(
            revision_id,
            rng.randint(1, 3),
            change_type=rng.choice(change_types),
            **change,
        )
        for revision_id, change in enumerate(changes)
    ]
    revisions_with_duplicates = [*revisions, *revisions[::5]]
    rng.shuffle(revisions_with_duplicates)
    return revisions_with_duplicates


def _make_flights(rng: Random) -> list[dict]:
    flights = [
        make_flight(
            flight_id,
            due=rng.randrange(0, 120) / 2,
            lag=rng.choice([-30, 0, 0.5, 1, 1, 1, 24, 90]),
            inbound_flight_id=rng.choice(
                [None, -1, 0, flight_id, flight_id - 1, flight_id + 1]
            ),
            carrier=rng.choice(["AA", "AA", "AA", "BB", "zz", None]),
            origin=rng.choice(AIRPORTS),
            airport=rng.choice(["NOR", "NOR", *AIRPORTS]),
            outcome=rng.choice(
                [*["landed"] * 8, "cancelled", "diverted", "Landed", None]
            ),
            arr_delay=rng.choice([None, -5, 14, 15, 30, 60, 90]),
            **{
                name: rng.choice([None, -5, 0, 15, 15]) for name in schema.CAUSE_MINUTES
            },
        )
        for flight_id in range(600)
    ]
    for report in rng.sample(flights, 60):
        report["reported_at"] += timedelta(microseconds=rng.choice([-1, 1]))
    unscheduled_flight = make_flight(600, scheduled_at=None)
    far_future_flight = make_flight(601, due=20_000, lag=-20_000, outcome="cancelled")
    max_delay_flights = [
        make_flight(602 + n, arr_delay=2**31 - 1, nas_delay=2**31 - 1) for n in range(2)
    ]
    duplicates = [*flights[::7], *[make_flight(604)] * 300]
    return [
        *flights,
        unscheduled_flight,
        far_future_flight,
        *max_delay_flights,
        *duplicates,
    ]


def _make_exports() -> dict[str, list[str]]:
    swapped_header = HEADER.replace("arr_flights,arr_del15", "arr_del15,arr_flights")
    malformed_lines = [
        make_csv_line(year="abc"),
        make_csv_line(year="2022.0"),
        make_csv_line(year=2**31),
        make_csv_line(month=-(2**31)),
        make_csv_line(arr_flights='"1,204.00"'),
        make_csv_line(arr_delay="n/a"),
        make_csv_line(arr_delay="NaN", arr_flights="5e4"),
        make_csv_line(carrier='""', airport="", arr_del15='""'),
        make_csv_line(year='"2021"', carrier_name='"Bjørk \\"', airport=" NOR "),
        make_csv_line(airport_name="x" * 20_000),
        make_csv_line() + ",",
        make_csv_line() + "," * 300_000,
        make_csv_line(arr_flights="12d", arr_del15="5F", arr_delay="0x1p3"),
        "\t",
        "2019,3",
        "#2019,3",
        ",",
        HEADER,
    ]
    return {
        "plain.csv": [
            HEADER,
            make_csv_line(),
            make_csv_line(),
            "",
            make_csv_line(year=2023),
        ],
        "faulty.csv": ["", "   ", HEADER, *malformed_lines],
        "_no header.csv": [make_csv_line(carrier="BB"), make_csv_line(carrier="CC")],
        ".swapped+%20=:#.gz": [swapped_header, make_csv_line()],
        "renamed.csv": [HEADER.replace("arr_del15", "late"), make_csv_line()],
        "shifted é.csv": [
            HEADER.replace("month,", ""),
            make_csv_line().replace(",1,", ",", 1),
        ],
        "tab first.csv": [
            "\t",
            HEADER,
            make_csv_line(),
            swapped_header,
            make_csv_line(arr_del15=7),
        ],
        "ambiguous.csv": [
            f"id,{HEADER.replace('year', 'yr')}",
            f"77,{make_csv_line()}",
        ],
        "extra.csv": [f"id,{HEADER}", f"7,{make_csv_line()}"],
        "shouting.csv": [
            ",".join(f'" {name.upper()} "' for name in schema.SOURCE_COLUMNS)
        ],
        "blank.csv": ["", " "],
    }
