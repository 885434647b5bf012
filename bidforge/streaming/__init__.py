"""Incremental maintenance of the latest-attribute table: a stream job and a batch upsert job."""
