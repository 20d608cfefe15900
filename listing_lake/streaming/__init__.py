"""Streaming jobs that process data incrementally as it arrives.

Each call processes all new data and returns, so it can be scheduled at any frequency. Checkpoints
are stored next to their output tables. No job uses a watermark: files can arrive weeks late, and
none of their rows may be dropped.
"""
