"""I/O utilities for landing folders, published tables, loads, merges and temporary storage."""
