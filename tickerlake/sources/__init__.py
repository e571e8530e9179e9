"""Sources and sinks: files, folder-backed lake tables, databases and HTTP providers."""
