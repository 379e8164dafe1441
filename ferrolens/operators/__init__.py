"""DataFrame-to-DataFrame operators, one per indicator."""
