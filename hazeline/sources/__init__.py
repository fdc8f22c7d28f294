"""Input table readers and parsers for raw provider responses and log files."""
