"""Sources and sinks: tables, CSV staging files, landed files, archives and the object store."""
