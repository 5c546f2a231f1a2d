"""DataFrame transformations, independent of input and output locations.

A few materialize an intermediate table in the scratch folder, so calling them triggers a Spark job.
"""
