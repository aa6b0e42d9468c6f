"""Per-row helpers and column functions used inside Spark jobs."""
