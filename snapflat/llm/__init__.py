"""Preparation of training text: near-duplicate joins, line and passage removal, quality rules, mixing and packing."""
