"""Reusable DataFrame transformations for reports and jobs."""
