"""Models that are trained by aggregation, stored as tables and applied by joins."""
