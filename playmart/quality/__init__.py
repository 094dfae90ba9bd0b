"""Data quality checks and audits. Unless noted otherwise, each returns violations; an empty result is a pass."""
