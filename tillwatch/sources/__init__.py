"""Data sources and sinks: tables, CSV exports, topics, the alert log and the model store."""
