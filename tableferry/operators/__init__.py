"""DataFrame-to-DataFrame operators, independent of tables and storage paths."""
