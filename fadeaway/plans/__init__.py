"""Basketball domain logic, implemented as DataFrame transformations."""
