"""Batch jobs that execute plans and write the results to a warehouse. Every job is idempotent."""
