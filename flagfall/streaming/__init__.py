"""Structured Streaming jobs that incrementally update stored tables as files land.

No job sets a watermark. Records arrive weeks late and meter clocks can be years ahead, so any
watermark would drop valid trips. To keep state small, each job either maintains an aggregate that
grows only with the date range, or uses the target table itself as its state.
"""
