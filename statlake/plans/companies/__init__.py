"""Company analyses: revenue, market structure, entity resolution over time and clustering by size."""
