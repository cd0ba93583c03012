"""DataFrame operators: staging, enrichment, ranking, quality, history."""
