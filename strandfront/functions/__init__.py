"""Row-level expressions. Most return Spark SQL strings for use in ``selectExpr`` or ``where``."""
