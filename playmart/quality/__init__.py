"""Constraints, checks and audits of the staged data and the star schema."""
