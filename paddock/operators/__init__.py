"""Reusable table operators: cleaning steps, per-key dedup and standings."""
