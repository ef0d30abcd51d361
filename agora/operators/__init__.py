"""Generic keyed-table operators: newest version, as-of state, change sets, sequences."""
