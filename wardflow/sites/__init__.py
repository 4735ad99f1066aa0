"""Batch processing across standalone sites. Each site has its own database, so IDs are only unique within a site."""
