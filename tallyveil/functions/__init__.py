"""Column-level expressions shared by the models and jobs."""
