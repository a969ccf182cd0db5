"""Plans over whole report sets: refresh bookkeeping, full and incremental refreshes."""
