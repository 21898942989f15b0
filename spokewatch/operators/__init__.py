"""DataFrame operations shared across jobs."""
