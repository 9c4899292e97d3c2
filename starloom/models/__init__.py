"""Models trained on the feeds: risk scores, product types, segments, recommendations and trends."""
