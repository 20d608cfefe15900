"""Market statistics. A "rate" is a price per square metre, and all medians are exact."""
