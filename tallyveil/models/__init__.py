"""DataFrame transformations for the sales star schema and the address table."""
