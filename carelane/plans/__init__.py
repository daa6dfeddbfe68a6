"""End-to-end jobs: ingest, model training and scoring, reports, and standard runs over a table folder."""
