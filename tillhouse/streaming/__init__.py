"""Structured Streaming jobs that incrementally update warehouse tables.

Rows must be handled correctly even if they arrive weeks late or more than once, so these jobs use no watermark
and keep their state in warehouse tables rather than a state store. Results do not depend on batch boundaries,
arrival order or restarts.
"""
