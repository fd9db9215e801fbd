"""Storage utilities for any file system that Spark supports: scratch space, locks and job ledgers."""
