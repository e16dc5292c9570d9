"""DataFrame-to-DataFrame transformations. They never read or write the caller's files."""
