"""Batch jobs that connect operators to storage. Each is safe to rerun after an interruption."""
