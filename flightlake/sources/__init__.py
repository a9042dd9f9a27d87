"""Readers and writers: feed tables, the partitioned archive, CSV export."""
