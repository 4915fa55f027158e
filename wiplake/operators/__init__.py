"""Reusable DataFrame operators: current versions, exact quantiles, sessions, bills of material."""
