"""Structured Streaming jobs that update tables incrementally as rows arrive.

Some rows arrive weeks late, so no job uses a watermark or drops late data. The final tables do
not depend on micro-batch boundaries, arrival order or restarts.
"""
