"""Data quality checks for the warehouse. Failures are returned as report rows instead of raising exceptions."""
