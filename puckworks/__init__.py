"""Ice-hockey statistics warehouse and analytics on Spark.

Loads raw game, stat-line, player and team exports; cleans and deduplicates
them; builds a star schema with season tables; checks data quality; and
answers leaderboard, career, distribution and special-teams questions, all as
DataFrame plans that run on a Spark cluster.
"""

__version__ = "0.1.0"
