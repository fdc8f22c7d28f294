"""Pipeline jobs. Each reads its inputs, applies operators and writes the results to a warehouse."""
