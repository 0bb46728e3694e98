"""Reusable, domain-agnostic DataFrame transformations, parameterized by column name."""
