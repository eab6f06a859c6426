"""Batch jobs that write to a warehouse. Each table is replaced atomically, so any job can be interrupted and rerun."""
