"""Normalize nested documents into nine flat staging tables and load them atomically."""
