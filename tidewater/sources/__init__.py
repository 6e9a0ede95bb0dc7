"""Readers and writers: landed feed pages, sheets, JSON landings, snapshots and catalog tables."""
