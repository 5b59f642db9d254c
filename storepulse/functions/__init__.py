"""Column-level helpers shared by the operators: ranking, seeded randomness, vector math,
calendar, hashing, geohash and geometry."""
