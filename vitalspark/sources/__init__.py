"""Readers for the warehouse tables: exported files, catalogue tables, JDBC and CSV lookups."""

from vitalspark.sources.warehouse import Warehouse, conform, open_warehouse

__all__ = ["Warehouse", "conform", "open_warehouse"]
