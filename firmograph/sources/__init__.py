"""I/O for source tables, feed and export files, persisted state and external stores."""
