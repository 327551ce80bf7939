"""Column-expression helpers: hex grid, great-circle distance, rounding, wall-clock time."""
