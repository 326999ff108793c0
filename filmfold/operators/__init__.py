"""DataFrame-to-DataFrame operators of the silver, gold, serving, statistics and ingest steps."""
