"""Column expressions shared by the reports.

Each rule that the warehouse dialect decides (integer percentages, the -1
"never" marker, second-boundary differences) lives in exactly one helper here.
All helpers are built-in Spark expressions, so they stay inside whole-stage
code generation and never depend on the session time zone.
"""

from tessera.functions.expressions import (
    epoch_ntz,
    LOCAL_ZONE,
    div,
    epoch_seconds_of_ntz,
    int_percent,
    is_live,
    minute_slot_epoch,
    ms_to_timestamp,
    ntz_from_epoch_seconds,
    rome_date_parts,
    round_percent,
    status_starts,
    utc_date_of_ms,
)

__all__ = [
    "epoch_ntz", "LOCAL_ZONE", "div", "epoch_seconds_of_ntz", "int_percent", "is_live",
    "minute_slot_epoch", "ms_to_timestamp", "ntz_from_epoch_seconds", "rome_date_parts",
    "round_percent", "status_starts", "utc_date_of_ms",
]
