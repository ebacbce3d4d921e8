"""Credit default scoring and portfolio risk reporting on Apache Spark."""

__version__ = "0.1.0"
