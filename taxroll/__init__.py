"""taxroll: Spark jobs for a county property-appraisal roll.

The package loads raw yearly exports (text columns exactly as exported) into
typed, deduplicated tables, audits and repairs the references between them,
profiles data quality, builds per-account documents and parcel GeoJSON, and
answers valuation, exemption and protest questions -- all as DataFrame plans
that Spark partitions, shuffles and optimises.

Layout:

* ``specs``      -- table definitions: columns, types, keys, parents, widths.
* ``functions``  -- column expressions for the cleaning rules (JVM-side only).
* ``sources``    -- readers for raw exports (Parquet, CSV folders, JDBC, shapefiles).
* ``operators``  -- reusable table operators: dedup, integrity, profiling, geometry,
                    sketches, graph components, documents, dossiers.
* ``plans``      -- the jobs and analyses, each a function of (spark, root).
* ``streaming``  -- incremental jobs built on Structured Streaming.
"""

__all__ = ["specs"]
