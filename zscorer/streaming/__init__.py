"""Structured Streaming versions of the fit, score and load jobs."""
