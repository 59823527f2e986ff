"""Batch jobs. Each reads its inputs, applies operators and writes tables, and is safe to rerun."""
