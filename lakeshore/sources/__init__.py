"""Readers: lake tables, day folders, file listings, footers, CSV, JSON and paged feeds."""
