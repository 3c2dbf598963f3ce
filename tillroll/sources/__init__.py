"""Input tables: fixed schemas and lazy readers."""

from tillroll.sources.tables import (
    BUSINESS_COLUMNS,
    INVOICE_LINES,
    LINE_AMENDMENTS,
    LINE_COLUMNS,
    LINE_FEED,
    conform_lines,
    read_invoice_lines,
    read_line_amendments,
    read_line_feed,
    read_table,
    table_path,
)

__all__ = [
    "BUSINESS_COLUMNS",
    "INVOICE_LINES",
    "LINE_AMENDMENTS",
    "LINE_COLUMNS",
    "LINE_FEED",
    "conform_lines",
    "read_invoice_lines",
    "read_line_amendments",
    "read_line_feed",
    "read_table",
    "table_path",
]
