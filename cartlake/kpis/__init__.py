"""Dashboard KPIs. Each takes a gold or silver DataFrame and returns a small summary table."""
