"""DataFrame operators: aggregation, layout, side data, top-k, user functions, graphs, sketches."""
