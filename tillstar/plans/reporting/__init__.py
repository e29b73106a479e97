"""Published reports, KPIs and dashboard exports."""
