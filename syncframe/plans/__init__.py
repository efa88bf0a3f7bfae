"""Sync plans: per-entity create / update / skip / error decisions against target snapshots,
plus the deliverables of a run (payloads, next snapshot, outcomes)."""
