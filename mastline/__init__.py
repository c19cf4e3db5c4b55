"""Mobile-network analytics and maintenance jobs for Apache Spark."""

__version__ = "0.1.0"
