"""Registry business logic as DataFrame transformations. Operators never read the system clock or save tables."""
