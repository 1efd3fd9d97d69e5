"""Data quality: validation rules for the source tables and reconciliation of place names."""
