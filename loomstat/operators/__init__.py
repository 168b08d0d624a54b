"""Table operators built from DataFrame operations: ranking, positions, sequences, layout."""
