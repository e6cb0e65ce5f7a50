"""Table operators: quality rules, row changes and versions, layout, access control, profiling."""
