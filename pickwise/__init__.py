"""pickwise: combination mining and outcome analysis for two-sided matches on Spark.

Given a table of five-against-five matches (or any table of item baskets), pickwise finds the
items that appear together or against each other, derives association rules, measures the win
rates of items, pairs and analyst-chosen sets, flags pairs that beat both members, and fits
winner models. Every operator is a function over Spark DataFrames, so the work stays
distributed as the data grows; the caller owns the SparkSession.
"""

__version__ = "0.1.0"
