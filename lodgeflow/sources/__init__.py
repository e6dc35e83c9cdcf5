"""Reading the operations tables, flattening their nested lists, loading CSV dumps
and writing new tables."""
