"""Ready-to-run jobs over a folder of input tables: lookups, builds and ingestion."""
