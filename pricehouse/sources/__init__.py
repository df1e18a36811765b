"""Data sources and sinks: tables, landed files, the warehouse and databases."""
