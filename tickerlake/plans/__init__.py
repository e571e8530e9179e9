"""The market-data jobs: staging ingest, lake layers, monitoring and analytics."""
