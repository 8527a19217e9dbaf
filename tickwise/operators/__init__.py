"""The analyses: DataFrame-in, DataFrame-out functions over the instance trace."""
