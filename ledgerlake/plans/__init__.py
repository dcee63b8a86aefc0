"""Composed jobs: silver loads, gold refreshes, marts and portfolio reports."""
