"""Data quality checks for the marts, staging tables and source documents."""
