"""storefloor: retail analytics for a clothing store with a smart fitting mirror, on Spark.

Every job is a function from DataFrames (or a table folder) to a lazy DataFrame, so Catalyst
sees the whole plan: filters and column lists reach the Parquet scan, aggregations run partial
then final, and adaptive execution picks join strategies at run time.

Modules:

* ``sources``   - declared table schemas, Parquet/CSV scans and sinks, image folders.
* ``functions`` - column expressions (id formats, floor bins, emotion scores, grids).
* ``operators`` - relational jobs: sales reports, stock, offers, emotions, faces, audits.
* ``plans``     - model-backed and multi-step jobs: segmentation, demand and pricing,
                  checkout, nightly refresh.
* ``streaming`` - Structured Streaming jobs with checkpointed state.
"""

from storefloor.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
