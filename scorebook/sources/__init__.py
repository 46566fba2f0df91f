"""Data sources and sinks: input tables, response files, output tables and CSV."""
