"""Readers for raw exports: Parquet snapshots, yearly CSV folders, JDBC tables and shapefiles."""
