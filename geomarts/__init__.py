"""geomarts: geo-social analytics on Spark.

Composable DataFrame operators over a social network's geo-tagged event log
(nearest-city assignment, local time, stays and travel, activity counts,
proximity matching) and the batch and streaming jobs built from them: user
location profiles, weekly and monthly zone activity, and friend
recommendations.
"""

__version__ = "0.1.0"
