"""Sources and sinks: tables, landed CSV, processed CSV, warehouse tables and published zones."""
