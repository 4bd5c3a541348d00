"""Sources and sinks: landing tables, CSV files and the stored sales table."""
