"""Structured Streaming jobs that incrementally update stored tables.

Records can arrive years late and must still be counted, so no job uses a watermark. Results do not
depend on arrival order, and a job restarted with the same target resumes from its checkpoint.
"""
