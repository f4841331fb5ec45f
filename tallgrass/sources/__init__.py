"""Sources and sinks: table folders, the lake, the warehouse and the HTTP fetch."""
