"""Sources and sinks: warehouse views, state tables, legacy text files and file listings."""
