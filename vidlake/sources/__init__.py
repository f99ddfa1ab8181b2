"""Readers: archived tables, landing CSV partitions and live API fetches."""
