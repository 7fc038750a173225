"""Readers: monthly trip files, the zone lookup, and trip text lines."""
