"""Reading, checking, ingesting and merging the code-history tables."""
