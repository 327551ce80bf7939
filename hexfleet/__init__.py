"""hexfleet: anomaly detection over vehicle GPS telemetry on Spark.

Pings are placed on a hexagonal grid, matched to authorized and restricted
zones, summarised per truck and day, and scored with explainable rules plus a
fleet-wide dwell baseline.  Every step is a DataFrame transformation.
"""

__version__ = "0.1.0"
