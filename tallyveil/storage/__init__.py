"""Output storage: targets, their tables and views, and scratch space."""
