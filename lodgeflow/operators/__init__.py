"""Shared set-based routines: dense numbering, patch joins, interval lookups,
accept/reject splitting and best-row picks."""
