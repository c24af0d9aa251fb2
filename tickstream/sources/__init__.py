"""Sources and sinks: declared schemas, tables, landing files, topics and snapshots."""
