"""Batch jobs that change the dataset or publish results, one atomic release at a time."""
