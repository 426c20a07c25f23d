"""Writers: the raw readings table, message topics, snapshots and quarantines."""
