"""Reusable relational steps: per-key winners, id assignment, merges, sinks and checks."""
