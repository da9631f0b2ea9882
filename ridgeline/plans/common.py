"""Parameters shared by the jobs that run over an export folder."""

from __future__ import annotations

# Reporting date of the retail exports: their order dates end in 2026, and the
# nightly reports look back from the first day after that span.
DEFAULT_AS_OF = "2027-01-01"

# Insert time given to rows that jobs over the exports add, so reruns give the
# same tables.
DEFAULT_NOW = "2027-01-01 00:00:00"
