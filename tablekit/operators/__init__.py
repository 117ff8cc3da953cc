"""DataFrame operators: joins, skew handling, ordering, aggregates, record binding, comparison."""
