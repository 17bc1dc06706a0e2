"""Writers: the point store, record archives, exports and the flagged history."""
