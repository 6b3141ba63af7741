"""Table schemas, loading, publishing and synthetic data."""
