"""Data sources and sinks: captures, topics, archives, live tables and logs."""
