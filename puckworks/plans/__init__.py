"""Composed plans: warehouse models, dashboard questions, data checks and incremental jobs."""
