"""Read-only reports. Each takes a session and a source, and returns a DataFrame."""
