"""Column expressions: cleaning, CSV fields, dates and business measures."""
