"""General DataFrame operators: keys, reshaping, change batches, hierarchies, constraints."""
