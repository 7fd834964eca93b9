"""Table maintenance: incremental loads, corrections, releases and compaction."""
