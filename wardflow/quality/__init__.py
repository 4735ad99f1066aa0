"""Data quality checks for stored tables and backups, plus backup restore and schema migration."""
