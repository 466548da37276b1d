"""DataFrame -> DataFrame operators: flattening, versions, joins, graphs and profiles."""
