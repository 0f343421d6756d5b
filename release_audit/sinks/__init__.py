"""Sinks: the clean and quarantine tables and the strict-JSON metrics document."""
