"""Structured Streaming jobs. Each processes all available data and resumes where it left off.

No job uses a watermark, so late applications are always counted in their event-time window. State
grows with time (windows, days), not with the number of applications.
"""
