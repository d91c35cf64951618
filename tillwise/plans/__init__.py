"""The reports, each a function of DataFrames, with their reference SQL
alongside."""
