"""Column expressions shared by the operators.

Everything here is a built-in Spark expression except the hashtag key,
whose Unicode decomposition Spark lacks; it runs as one Arrow-batched
pandas UDF, and only on the tags that are not plain ASCII.
"""
