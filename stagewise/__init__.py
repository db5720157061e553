"""stagewise: recruiting-funnel analytics on Spark.

The package turns landed applicant-tracking data (job, candidate and
activity snapshots, candidate detail records, résumé files and recorded API
responses) into candidate profiles, a stage-event log, stage intervals and
daily stage tables, plus reports over them. Every operator takes and returns
DataFrames; the work runs as Spark joins, aggregations, windows and
streaming queries.
"""

from stagewise.config import FunnelConfig

__all__ = ["FunnelConfig"]
