"""Setup, streaming pipelines and maintenance for the bronze, silver and gold tables."""
