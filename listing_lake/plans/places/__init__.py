"""Geospatial analysis of listings: landmarks, shoreline distance and price maps."""
