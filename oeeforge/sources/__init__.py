"""Reading landing tables and writing KPI tables."""

from oeeforge.sources.maintenance import add_column_if_absent, delete_using, update_from, update_where
from oeeforge.sources.tables import LANDING_TABLES, read_table, read_tables
from oeeforge.sources.writers import (
    append,
    checkpoint_root,
    full_refresh,
    insert_if_absent,
    materialize,
    new_run_dir,
    path_exists,
    reject_duplicate_keys,
    replacing_partitions,
    snapshot,
    stored_rows,
    upsert,
    write_time_partitioned,
    written,
)

__all__ = [
    "append",
    "LANDING_TABLES",
    "add_column_if_absent",
    "delete_using",
    "update_from",
    "update_where",
    "checkpoint_root",
    "full_refresh",
    "insert_if_absent",
    "materialize",
    "new_run_dir",
    "path_exists",
    "read_table",
    "read_tables",
    "reject_duplicate_keys",
    "replacing_partitions",
    "snapshot",
    "stored_rows",
    "upsert",
    "write_time_partitioned",
    "written",
]
