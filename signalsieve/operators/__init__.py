"""DataFrame transformations that return DataFrames or small sets of fitted parameters."""
