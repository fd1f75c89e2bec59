"""postlens: Spark-native analytics for streams and archives of social-media posts.

The package turns landed statuses into cleaned posts, counts hashtags, words
and mentions per interval, scores sentiment against word and emoji lexicons,
stores the results as partitioned tables and answers per-topic questions over
them. Every job is a DataFrame plan; see README.md for the layout.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
