"""Writers for data lake tables with atomic commits, upserts and CSV exports."""
