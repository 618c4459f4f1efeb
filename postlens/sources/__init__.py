"""Readers and writers: input tables, the post archive and live documents."""
