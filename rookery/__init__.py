"""rookery: chess game archives as Spark DataFrames.

Reads PGN archives (plain or bzip2 files, or landed chunks of them), turns them
into one row per game, builds the winner-to-loser graph of players and scores
players with static PageRank in both directions, overall and per speed class.
Everything is expressed with DataFrame operations so Catalyst plans the work.
"""

__version__ = "0.1.0"
