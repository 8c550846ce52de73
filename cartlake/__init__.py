"""Data lake, KPIs, data quality jobs and models for online marketplace order data."""

__version__ = "0.1.0"
