"""Sources and sinks: declared schemas, landed tables, word lists, channels, stored tables."""
