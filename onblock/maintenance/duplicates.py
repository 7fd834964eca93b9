"""Deduplicate records by airline, airport and month."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from onblock.functions.columns import all_not_null
from onblock.operators.latest import max_row_per_key
from onblock.plans.silver import fill_measures
from onblock.schema import BIGINT, BRONZE_SCHEMA, MEASURES, RECORD_KEY, build_schema
from onblock.session import run_concurrently
from onblock.sources.parquet import write_table

log = logging.getLogger(__name__)

LATEST_RECORDS_SCHEMA = build_schema(BRONZE_SCHEMA, version_count=BIGINT)


def get_latest_records(bronze: DataFrame) -> DataFrame:
    """Return the most recently ingested record for each complete key, with missing measures filled.

    Ties within a load are broken by measures and then names, both descending, so the result never
    depends on row order. ``version_count`` is the number of rows per key before deduplication.
    """
    order_by = ["ingested_at", *MEASURES, "carrier_name", "airport_name"]
    keyed_records = fill_measures(bronze.filter(all_not_null(*RECORD_KEY)))
    return max_row_per_key(
        keyed_records, RECORD_KEY, order_by, count_as="version_count"
    )


def write_latest_records(
    bronze: DataFrame, folder: str, incomplete_key_folder: str
) -> int:
    """Write the output of `get_latest_records` to ``folder`` and return its row count.

    Rows with a null in any key column are written to ``incomplete_key_folder``.
    """
    jobs = [
        partial(write_table, get_latest_records(bronze), folder),
        partial(
            write_table,
            bronze.filter(~all_not_null(*RECORD_KEY)),
            incomplete_key_folder,
        ),
    ]
    record_count, incomplete_key_count = run_concurrently(bronze.sparkSession, jobs)
    log.info(
        "%d records kept, %d rows with an incomplete key set aside",
        record_count,
        incomplete_key_count,
    )
    return record_count
