"""Layout, loading, data quality checks and maintenance for the bronze, silver and gold layers."""
