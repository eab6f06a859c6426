"""Streaming jobs that keep warehouse tables up to date, with exactly-once semantics across restarts."""
