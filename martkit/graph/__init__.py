"""Graph jobs implemented as joins and aggregations. Edges have ``src`` and ``dst`` columns."""
