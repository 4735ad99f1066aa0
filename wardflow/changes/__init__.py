"""Bulk database changes that produce the same result as applying the requests sequentially."""
