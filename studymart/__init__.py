"""A Spark warehouse that transforms nested JSON pages from clinical-study registries into a validated star schema."""

__version__ = "0.1.0"
