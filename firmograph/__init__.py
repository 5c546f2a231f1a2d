"""Company profiles, search documents and recommendations from crawled JSON feeds, on Spark."""

__version__ = "0.1.0"
