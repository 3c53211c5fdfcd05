"""Batch jobs that read from and write to folders. Each returns a summary report."""
