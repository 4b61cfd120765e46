"""Readers for the raw tables and the warehouse folder the jobs write to."""

from lapsehouse.sources.tables import read_table
from lapsehouse.sources.warehouse import Warehouse

__all__ = ["read_table", "Warehouse"]
