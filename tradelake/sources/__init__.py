"""Sources and sinks: snapshot folders, landing folders, CSV, zip archives,
catalog tables and JDBC databases."""
