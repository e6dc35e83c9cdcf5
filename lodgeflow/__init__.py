"""lodgeflow: Spark DataFrame jobs for a chain of serviced-apartment branches.

Reports, lookups, batch intake, keyed updates, cleanup, audits and streams over
the operations tables (branches, staff, guests, reservations, rentals, bills,
payments, meter readings, room services, the supply ledger and inspections).
Every job is a function from DataFrames to DataFrames; I/O stays at the edges
(``lodgeflow.sources``) so Catalyst plans each job end to end.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
