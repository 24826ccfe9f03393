"""Sources and sinks: landed tables, the history store, CSV history files, the fetch job."""
