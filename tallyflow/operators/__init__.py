"""Transformations and table updates shared by batch and streaming jobs."""
