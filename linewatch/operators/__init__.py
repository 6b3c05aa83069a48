"""General-purpose, skew-resistant operators for timelines, intervals and graphs."""
