"""DataFrame-to-DataFrame operators over raw and clean readings."""
