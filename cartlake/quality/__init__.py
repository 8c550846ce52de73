"""Data quality: contract validation, profiling, quarantine and audits."""
