"""Analytics that complement the reports: segments, audience, users, feed, messaging and data quality."""
