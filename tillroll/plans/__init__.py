"""End-to-end plans: the sales table, audits, insights, loads and reports."""
