"""DataFrame-to-DataFrame building blocks: cleaning, zone lookups, ranking, reshaping."""
