"""Bulk subscription-renewal adjustment and billing reconciliation on Spark.

The library works on the billing tables of a hosting provider (packages,
price plans, services, invoices, their links, per-service fields and the
account ledger).  It selects services by package keyword or server range,
voids unpaid renewal invoices and credits partial payments, repairs renewal
dates that ran ahead of their billing cycle, shifts renewal dates by a number
of days and verifies every change against a before-image.  Every operation is
a function that returns new DataFrames; published runs are written under a
run id and never overwrite their inputs.
"""

from billshift.sources.tables import BillingTables, read_tables

__all__ = ["BillingTables", "read_tables"]
