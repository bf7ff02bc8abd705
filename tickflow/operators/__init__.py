"""DataFrame-to-DataFrame operators: parsing, enrichment, KPIs, rankings, tables, change logs, reports."""
