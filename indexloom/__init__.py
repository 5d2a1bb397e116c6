"""Build, maintain and analyse equity indices from daily price tables with Apache Spark."""

__version__ = "0.1.0"
