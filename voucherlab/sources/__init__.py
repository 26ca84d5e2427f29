"""Sources and sinks: table scans, request-body decoding, retrying writes."""

from voucherlab.sources.bodies import (
    DEFAULTS,
    REQUEST_FIELDS,
    body_is_valid,
    body_problems,
    decode_request_bodies,
    inspect_bodies,
    rejection_reason,
)
from voucherlab.sources.sinks import (
    catalog_writer,
    jdbc_writer,
    overwrite_partitions,
    publish_table,
    source_key,
    workspace,
)
from voucherlab.sources.tables import (
    HISTORY_SCHEMA,
    SchemaMismatch,
    check_schema,
    read_table,
    scan_history,
    scan_published,
    stack_lookups,
    table_path,
)

__all__ = [
    "DEFAULTS",
    "HISTORY_SCHEMA",
    "REQUEST_FIELDS",
    "SchemaMismatch",
    "body_is_valid",
    "body_problems",
    "catalog_writer",
    "check_schema",
    "decode_request_bodies",
    "inspect_bodies",
    "jdbc_writer",
    "overwrite_partitions",
    "publish_table",
    "read_table",
    "rejection_reason",
    "scan_history",
    "scan_published",
    "source_key",
    "stack_lookups",
    "table_path",
    "workspace",
]
