"""Data sources and sinks: tables, API responses, workbooks and directories."""
