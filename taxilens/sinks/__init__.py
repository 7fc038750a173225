"""Writers: ordered single-file CSV reports, delivered to one or more destinations."""
