"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

Each constant lives next to the query code it checks; this module only
collects them by query name. Tables are registered as views under their
own names.
"""

from __future__ import annotations

from .plans.line_audit import SEND_TRANSFER_LINES_SQL, DELEGATECALL_LINES_SQL
from .sources.submissions import ACCEPTED_SOURCES_SQL, SUBMISSION_REJECTS_SQL
from .plans.samples import SAMPLE_NAMES_SQL
from .queries import PATTERN_CATALOG_SQL, SOURCE_LINES_SQL


def reference_sql() -> dict[str, str]:
    return {
        "accepted_sources": ACCEPTED_SOURCES_SQL,
        "submission_rejects": SUBMISSION_REJECTS_SQL,
        "send_transfer_lines": SEND_TRANSFER_LINES_SQL,
        "delegatecall_lines": DELEGATECALL_LINES_SQL,
        "sample_names": SAMPLE_NAMES_SQL,
        "pattern_catalog": PATTERN_CATALOG_SQL,
        "source_lines": SOURCE_LINES_SQL,
    }
