"""Sources and sinks: object listings, raw feed files, stages and the warehouse."""
