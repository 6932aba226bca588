"""File sinks: CSV exports for BI tools and JSON report documents."""
