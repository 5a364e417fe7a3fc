"""Jobs that produce estimates from sketches and machine learning models."""
