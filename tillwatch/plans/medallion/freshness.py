"""Check whether silver tables are up to date with their upstream raw tables."""

import logging

from tillwatch.sources.lake import Lake
from tillwatch.sources.raw import raw_state

log = logging.getLogger(__name__)

_SALES_TABLES = (
    "raw_customers",
    "raw_products",
    "raw_transactions",
    "transaction_batches",
)
_UPSTREAM_TABLES = {
    "silver_customers": ("raw_customers",),
    "silver_products": ("raw_products",),
    "silver_transactions": _SALES_TABLES,
    "silver_quarantine": _SALES_TABLES,
}
_RAW_STATE_KEY = "raw_state"


def build_lineage_metadata(lake: Lake, table: str, data_dir: str | None) -> dict:
    """Return commit metadata recording the upstream raw tables' state, if `data_dir` is set."""
    return (
        {_RAW_STATE_KEY: raw_state(lake.spark, data_dir, _UPSTREAM_TABLES[table])}
        if data_dir
        else {}
    )


def is_up_to_date(lake: Lake | None, data_dir: str, *tables: str) -> bool:
    """Return whether the silver tables exist and their upstream raw tables are unchanged.

    Tables built from landed files, or with raw tables missing from `data_dir`, count as up to date.
    """
    if not (lake and lake.holds(*tables)):
        return False
    for table in tables:
        recorded_state = lake.table(table).last_note(_RAW_STATE_KEY)
        current_state = raw_state(lake.spark, data_dir, _UPSTREAM_TABLES[table])
        if recorded_state and all(current_state) and recorded_state != current_state:
            return False
    log.info(
        "Reading the stored %s, not the raw tables in %s", ", ".join(tables), data_dir
    )
    return True
