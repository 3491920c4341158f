"""End-to-end jobs built from the operators: grids, cohort features, scoring, training, ingest and backfills."""
