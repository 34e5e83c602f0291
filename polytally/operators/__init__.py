"""DataFrame operators: records and values, aggregates, bounded joins, pairs."""
