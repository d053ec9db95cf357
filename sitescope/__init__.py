"""Spatial accessibility and site-selection analytics on Spark DataFrames.

Given census areas (polygons with demographics) and facilities (categorised
points), the package counts facilities within reach of each area, finds the
nearest one, scores demand and ranks underserved places, and produces
dashboard summaries, map layers and data-quality reports.  Every operation is
a ``DataFrame -> DataFrame`` function built from Spark's own column
expressions, so Catalyst plans and distributes all of the work.
"""

#: Stored models are built again when this changes, so raise it with any rule that shapes them.
__version__ = "0.3.0"

from sitescope.config import DEFAULTS, AnalysisConfig, Region

__all__ = ["AnalysisConfig", "DEFAULTS", "Region", "__version__"]
