"""Reusable DataFrame operators: ranking, validation rules, keyed merges, graph walks."""
