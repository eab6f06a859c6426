"""Storage I/O: CSV deliveries, warehouse tables, text dumps and scratch space."""
