"""Readers for the application's tables and files, and the Parquet tables that jobs write."""
