"""costlens: cloud-warehouse usage and cost reporting on Apache Spark."""

__version__ = "0.2.0"
