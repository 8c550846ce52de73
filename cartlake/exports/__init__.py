"""Ingestion of uploaded CSV exports, stored one file per row, each with its own header."""
