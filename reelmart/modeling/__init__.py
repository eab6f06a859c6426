"""DataFrame transformations that build the modeled and cleaned tables from the staging tables."""
