"""Readers: landed text logs, the stored typed log and the side tables."""
