"""Batch jobs that write to the lake. Each is safe to rerun after an interruption."""
