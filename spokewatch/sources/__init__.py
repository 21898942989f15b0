"""Data sources and sinks: CSV exports, the message topic and stored tables."""
