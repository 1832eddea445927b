"""DataFrame operators: enrichment, route and demand aggregates, rankings,
graph and chord-chart structures, clustering and sketches."""
