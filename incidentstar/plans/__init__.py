"""Jobs composed from the operators: store, refresh, backfill, reports, SQL."""
