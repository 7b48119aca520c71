"""End-to-end batch jobs that read inputs, run operators and publish tables."""
