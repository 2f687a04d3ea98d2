"""Restartable jobs that read inputs, apply plans, send requests and write outputs."""
