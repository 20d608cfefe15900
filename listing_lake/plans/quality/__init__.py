"""Data quality checks that detect silent data loss and corruption in the lake."""
