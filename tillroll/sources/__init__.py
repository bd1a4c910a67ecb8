"""Sources and sinks: workbook decoding, layer storage, Parquet export and JDBC."""
