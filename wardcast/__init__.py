"""Hospital readmission risk on Apache Spark: features, models, reports and streams."""

__version__ = "0.1.0"
