"""Structured Streaming jobs that update their outputs incrementally as new files arrive.

Each call processes the files added since the last call with the same output directory and returns the updated
output. Rows may be arbitrarily late or duplicated, so no watermarks are used: results are independent of
arrival order and micro-batch boundaries.
"""
