"""Schemas and vocabularies of the study registry, from raw API responses to the star schema."""
