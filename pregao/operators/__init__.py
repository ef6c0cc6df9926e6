"""DataFrame-to-DataFrame operators: decoding, filters, master, search, ordering."""
