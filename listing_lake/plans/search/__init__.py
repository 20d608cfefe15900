"""Batch evaluation of stored searches against the lake."""
