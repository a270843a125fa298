"""Writers: versioned table replacement, partitioned writes, CSV, JSON archives and file copies."""
