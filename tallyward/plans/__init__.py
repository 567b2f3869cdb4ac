"""Multi-step jobs that write their results: load, validate, report, and the end-to-end workflow."""
