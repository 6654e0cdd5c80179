"""DataFrame-to-DataFrame operators over the search log."""
