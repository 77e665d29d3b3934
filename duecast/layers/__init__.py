"""Account data layers: bronze (typed), silver (decoded), gold (features) and scorecard scores.

Two pipelines build these layers. The *daily* pipeline feeds the models: it keeps every row and
skips missing months. The *warehouse* pipeline feeds the reports: it quarantines invalid rows,
returns a null total if any month is missing and rounds ratios to four decimal places.
"""
