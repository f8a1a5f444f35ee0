"""Output sinks: persisted tables, CSV exports and scratch storage."""
