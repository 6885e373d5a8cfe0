"""Reusable DataFrame operators shared by the questions and the pipelines."""
