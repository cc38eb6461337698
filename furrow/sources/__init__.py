"""Sources and sinks: tables, the helpline API envelope, workbooks, CSV,
Avro and Parquet."""
