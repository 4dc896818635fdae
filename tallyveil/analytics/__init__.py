"""Sales reports built on the order models."""
