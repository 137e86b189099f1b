"""Cross-drawer analytics: audits, trends, cashier behaviour and report queue health."""
