"""Row-level expressions.

Expressions are built as Spark SQL strings. Tables have up to 45 derived columns, and a single
``selectExpr`` call builds such a projection about ten times faster than the equivalent ``Column``
API calls while producing the same plan.
"""
