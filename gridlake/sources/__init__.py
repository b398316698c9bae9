"""Data sources and sinks: the landing zone, catalog tables and archives."""
