"""Sources and sinks: input tables, message topics, output folders and mutable tables."""
