"""playlens: game-store and player-activity analytics on Spark.

Turns raw feed lines, review documents, stored pages and API responses into
typed tables, and computes tag, sales, playtime, click, leaderboard, graph and
model results as DataFrame jobs that run in batch or with Structured Streaming.
"""

__version__ = "0.1.0"
