"""Fuzzy c-means clustering of large tables, text files and streams with Apache Spark."""

import sys

from pyspark import cloudpickle

from penumbra.jobs.assignments import AssignmentTable
from penumbra.jobs.cluster_files import FileOptions, cluster_files, resume_cluster_files
from penumbra.jobs.cluster_table import cluster_table
from penumbra.jobs.ingest import ingest_files
from penumbra.jobs.refresh import refresh_model
from penumbra.jobs.score_files import score_files
from penumbra.model import Model
from penumbra.operators.grouped import fit_groups
from penumbra.operators.scoring import (
    assign_clusters,
    memberships,
    score,
    top_memberships,
)
from penumbra.operators.training import fit
from penumbra.operators.validation import NoPointsError, valid_points, validate_points
from penumbra.settings import Settings
from penumbra.sources.synthetic import random_points
from penumbra.sources.text import read_centers, read_points

__all__ = [
    "AssignmentTable",
    "FileOptions",
    "Model",
    "NoPointsError",
    "Settings",
    "assign_clusters",
    "cluster_files",
    "cluster_table",
    "fit",
    "fit_groups",
    "ingest_files",
    "memberships",
    "random_points",
    "read_centers",
    "read_points",
    "refresh_model",
    "resume_cluster_files",
    "score",
    "score_files",
    "top_memberships",
    "valid_points",
    "validate_points",
]

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
