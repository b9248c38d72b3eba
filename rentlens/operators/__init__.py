"""DataFrame-to-DataFrame operators over listing, response and page tables."""
