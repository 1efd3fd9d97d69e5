"""Data sources and sinks: raw files, warehouse tables and the dashboard database."""
