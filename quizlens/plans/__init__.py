"""Jobs composed from the operators: queries over a table folder, reports, ingest."""
