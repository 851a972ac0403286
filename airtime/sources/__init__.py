"""Reading the raw tables and writing versioned snapshots."""
