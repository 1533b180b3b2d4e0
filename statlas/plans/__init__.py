"""Domain tables and analyses, implemented as DataFrame transformations."""
