"""Warehouse data sources: feed definitions, Parquet tables and CSV landing areas."""
