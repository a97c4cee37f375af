"""The core pipeline: loads, replication, the three models, the report and the full refresh."""
