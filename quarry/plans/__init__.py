"""Pipelines of steps, whole jobs, the sample job and shared working folders."""
