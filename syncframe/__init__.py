"""syncframe: Spark jobs that reconcile HR, expense, mileage, travel and payables data.

The library reads landed HR feeds, target-system snapshots and payables files as
DataFrames and plans create / update / skip / error actions, renders payloads,
audits, redacts and summarizes runs.  Every job is a Spark plan over whole
tables.  No data set is collected to the Spark driver; only small values reach
it, such as counts, a maximum row number or an inferred schema.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
