"""A playback and subscription warehouse on Apache Spark.

Raw records land in Bronze, become typed events and plan history in Silver, and are published as a Gold
star schema that attributes each play to the user's plan at the time of playback.
"""
