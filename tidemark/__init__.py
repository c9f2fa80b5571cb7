"""tidemark: Spark jobs for multi-tenant game telemetry (ingest, lake, history, reconciliation, churn, segments, web traffic)."""
