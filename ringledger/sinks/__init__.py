"""Writers for lake runs, reports and tables that are upserted by key."""
