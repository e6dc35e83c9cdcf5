"""The jobs: reports, lookups, intake, keyed updates, cleanup, audits and chained runs."""
