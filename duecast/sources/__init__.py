"""Data sources and sinks: input tables, CSV deliveries and persisted tables."""
