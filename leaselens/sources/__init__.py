"""Sources and sinks: Parquet tables, XML responses, the stored registry, the outbox and JDBC databases."""
