"""Jobs of the recruiting warehouse: ingestion, models, analyses and checks."""
