"""Column expressions shared by the jobs (names, ages, labels, calendar math)."""

from lodgeflow.functions.exprs import (
    age_at,
    code,
    day_boundaries,
    entry_supply,
    full_name,
    hour_boundaries,
    minute_boundaries,
    month_boundaries,
    norm_text,
    room_floor,
    room_label,
    sunday_week,
    ts,
)
