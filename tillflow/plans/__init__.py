"""Jobs that read and write stored tables: ingesting, refreshing, merging, publishing and compacting."""
