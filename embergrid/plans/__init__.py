"""Batch jobs that compose operators and define their inputs and outputs."""
