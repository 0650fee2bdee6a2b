"""Relational operators over the billing tables.

Each function takes DataFrames (or a BillingTables mapping) and returns a
DataFrame; none of them collects table rows to the driver.
"""
