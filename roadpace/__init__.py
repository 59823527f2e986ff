"""Road speed enforcement on Apache Spark.

Roadside cameras report plates and speeds. This package validates those detections, detects
instantaneous (single-camera) and average-speed (two-camera) violations, stores one record per plate
and day, and reports on offenders, traffic, cameras and feed health.
"""

__version__ = "0.2.0"
