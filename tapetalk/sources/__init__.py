"""Data sources and sinks: topics, the trade archive and keyed tables."""
