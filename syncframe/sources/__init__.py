"""Readers and writers: landed tables, landed API pages, files, exports, outbox and snapshots."""
