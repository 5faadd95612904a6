"""Data sources and sinks: the raw response log, the provider feeds and the warehouse."""
