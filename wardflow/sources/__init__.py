"""Readers and writers for table files, databases, SQL backups, request bodies and snapshots."""
