"""Key-value store loading and maintenance: profiles, key placement and replica repair."""
