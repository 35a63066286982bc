"""Data sources and sinks. Every location is a Hadoop URI supplied by the caller."""
