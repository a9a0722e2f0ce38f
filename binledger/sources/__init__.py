"""Reading tables, publishing them atomically and staging intermediate results."""
