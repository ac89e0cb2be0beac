"""Nearest-neighbour graphs over the ``embeddings`` table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from knotwork.sources.tables import read_table

APPROXIMATE_RECALL = 0.9
