"""Batch pipelines that write tables: landing, raw, trusted, forecast history and refined results."""
