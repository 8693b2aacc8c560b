"""Sources and sinks: declared source schemas, the directory export, JDBC reads and the table store."""
