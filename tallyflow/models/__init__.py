"""Machine learning models, fitted with Spark aggregations or MLlib without collecting training data into Python."""
