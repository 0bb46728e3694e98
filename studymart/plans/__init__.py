"""Pipelines that orchestrate the warehouse stages."""
