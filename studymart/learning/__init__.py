"""Models trained on the star schema with Spark ML and plain aggregations."""
