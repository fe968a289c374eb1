"""DataFrame transformations for the ingest, catalog and download pipelines."""
