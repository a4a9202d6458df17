"""Data sources and sinks: raw tables, the output store, CSV deliveries and databases."""
