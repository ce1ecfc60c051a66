"""Screening causal assessment of stream biological condition on Spark.

The package cleans raw monitoring feeds into base tables, finds ecologically
similar comparator sites, scores three lines of evidence per stressor and
votes them into per-module verdicts, for all target sites in one Spark job.
"""

from .config import AssessmentConfig

__all__ = ["AssessmentConfig"]
