"""Reports on the captures and history tables, implemented as DataFrame transformations."""
