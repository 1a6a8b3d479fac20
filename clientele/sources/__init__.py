"""Reading raw tables, CSV ingest and export, publishing relations and the run log."""
