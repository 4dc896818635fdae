"""Incremental table updates that rewrite only the data affected by each batch."""
