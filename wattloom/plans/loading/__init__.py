"""Jobs that ingest source files and raw readings into validated, typed tables."""
