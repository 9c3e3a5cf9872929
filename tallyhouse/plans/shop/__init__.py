"""Shop pipelines: validated loads of raw inserts, and deletes that enforce foreign key constraints."""
