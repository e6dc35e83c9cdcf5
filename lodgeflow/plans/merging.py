"""Puts what an intake run adds into the stored parent tables, so that every report sees it at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.intake import IntakeResult
from lodgeflow.sources.parents import append_parents, merge_children

#: Parent tables and their keys.
PARENTS = {"rentals": "rental_number", "bills": "billing_number", "inspections": "inspection_number"}
#: New rows that are children: their parent table and its list.
CHILDREN = {"periods": ("rentals", "periods"), "bill_lines": ("bills", "lines"), "damages": ("inspections", "damages")}


def _damages_with_tasks(damages: DataFrame, tasks: DataFrame | None) -> DataFrame:
    """Each damage with its maintenance task as a struct, as inspections hold them."""
    if tasks is None:
        return damages
    fields = {"maintenance_number": "long", "created_time": "timestamp_ntz", "status": "string", "start_time": "timestamp_ntz", "finished_time": "timestamp_ntz",
              "modified_time": "timestamp_ntz", "description": "string", "category": "string", "requester_num": "long", "objects": "array<long>", "employees": "array<long>"}
    made = {"modified_time": F.col("created_time"), "objects": F.array(), "employees": F.array()}
    task = F.struct(*[(F.col(c) if c in tasks.columns else made.get(c, F.lit(None))).cast(kind).alias(c) for c, kind in fields.items()])
    return damages.join(tasks.select("maintenance_number", task.alias("maintenance")), "maintenance_number", "left")


def merge_intake(result: IntakeResult, root: str) -> dict[str, DataFrame]:
    """Add an intake run's new rentals, bills and inspections to the parent tables under ``root``, and put its new
    periods, bill lines and damages into their parents. Returns what ``merge_children`` says of each table.

    Safe to repeat: parents already stored and children already in their lists add nothing.
    """
    rows = result.new_rows
    for table, key in PARENTS.items():
        if table in rows:
            append_parents(rows[table], key, f"{root}/{table}")
    out = {}
    for name, (table, children) in CHILDREN.items():
        if name in rows:
            batch = _damages_with_tasks(rows[name], rows.get("maintenance")) if name == "damages" else rows[name]
            out[table] = merge_children(batch, PARENTS[table], children, f"{root}/{table}")
    return out
