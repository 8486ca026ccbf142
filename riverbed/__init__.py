"""riverbed: Spark ELT jobs that turn stored API responses and landed rows into
keyed raw tables, analytics models, data-quality reports and retrieval documents.

Layout:

- ``sources``    reading tables and files, building and sending API requests
- ``functions``  column expressions (text cleaning, flag parsing, tiers, JSON fields)
- ``operators``  DataFrame -> DataFrame building blocks (settling, decoding, loads,
                 rollups, pivots, checks, corpus)
- ``plans``      the jobs of each domain, composed from operators
- ``streaming``  Structured Streaming versions of the keyed loads
"""

from riverbed.session import build_session, shared_dir, warehouse_dir

__all__ = ["build_session", "shared_dir", "warehouse_dir"]
