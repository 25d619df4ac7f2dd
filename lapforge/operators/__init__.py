"""DataFrame operators of the lap pipeline: selections, windows, joins, copies."""
