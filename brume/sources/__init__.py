"""Sources and sinks: table scans, landed files, the CSV export, the star store."""
